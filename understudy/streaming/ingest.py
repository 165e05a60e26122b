"""Streaming ingestion of raw CSV records into Parquet."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from understudy.functions import csv_fields
from understudy.functions.sql import ident
from understudy.operators.csv_records import parse_records
from understudy.sources.parquet import read_table
from understudy.streaming.runner import StreamJob, StreamTarget

ACCEPTED, REJECTED = "accepted", "rejected"


def convert_records(
    records_df: DataFrame, schema: StructType, target: StreamTarget
) -> StreamJob:
    """Parse each ``record_text`` and append it to a typed Parquet table or a rejects table.

    Other columns, such as a record number, are passed through. Headers may appear anywhere in the
    stream: a record is skipped as a header if its first field is the name of the first column.
    """
    data_df = records_df.filter(
        f"NOT {csv_fields.starts_with_field('record_text', schema.names[0])}"
    )
    parsed_df = parse_records(data_df, schema)
    passthrough_columns = [
        ident(name) for name in records_df.columns if name != "record_text"
    ]
    tables = {
        ACCEPTED: parsed_df.filter("reject_reason IS NULL").select(
            *passthrough_columns, "parsed.*"
        ),
        REJECTED: parsed_df.filter("reject_reason IS NOT NULL").drop("parsed"),
    }
    queries = [
        target.start(
            df.writeStream.format("parquet").options(
                path=f"{target.path}/{name}", compression="snappy"
            ),
            name,
        )
        for name, df in tables.items()
    ]
    path = f"{target.path}/{ACCEPTED}"
    accepted_schema = tables[ACCEPTED].schema
    return StreamJob(
        queries, lambda: read_table(records_df.sparkSession, path, accepted_schema)
    )
