"""SQL expressions for documents, and helpers to add result columns without name collisions."""

from string import ascii_lowercase

from pyspark.sql import DataFrame

from understudy.functions.sql import ident, literal

# Join results on id and text hash, so null or duplicate ids cannot match the wrong text.
DOC_KEY = ["doc", "text_hash"]
DOC_KEY_EXPRS = ["coalesce(bigint(doc_id), -1L) AS doc", "xxhash64(text) AS text_hash"]

TEXT_BYTES = "coalesce(binary(text), X'')"

# The Unicode blocks of Thai and Lao, Myanmar, Khmer, kana, and Chinese characters.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff"
    r"\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{323af}"
)
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_SPACED_SCRIPT_CHAR = f"[{_WORD_CHARS}&&[^{_UNSPACED_SCRIPT_RANGES}]]"
_WORD_PATTERN = f"[a-z{_SPACED_SCRIPT_CHAR}]+|[{_WORD_CHARS}]"
# Explicitly listed characters use a lookup table, which is much faster than a range or category.
_CLAUSE_PATTERN = f" *+([ {ascii_lowercase}{_SPACED_SCRIPT_CHAR}]++|[{_WORD_CHARS}])"

_INPUT_PREFIX = "input:"
INPUT_TEXT = ident(f"{_INPUT_PREFIX}text")


def prefix_input_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` and prefix the input columns so intermediate columns cannot collide."""
    prefixed = (
        f"{ident(name)} AS {ident(_INPUT_PREFIX + name)}" for name in docs.columns
    )
    return docs.selectExpr(*prefixed, *columns)


def restore_input_columns(rows: DataFrame, /, **results: str) -> DataFrame:
    """Restore the prefixed input columns and add ``results``, replacing any of the same name."""
    names = [
        name.removeprefix(_INPUT_PREFIX)
        for name in rows.columns
        if name.startswith(_INPUT_PREFIX)
    ]
    columns = {
        name.lower(): f"{ident(_INPUT_PREFIX + name)} AS {ident(name)}"
        for name in names
    }
    columns |= {name: f"{expression} AS {name}" for name, expression in results.items()}
    return rows.selectExpr(*columns.values())


def normalized_words(text: str) -> str:
    """Return SQL that tokenizes text into lowercase runs of letters and digits, in any script.

    In scripts that are written without spaces, each character counts as a word.
    """
    return f"regexp_extract_all(lower({text}), {literal(_WORD_PATTERN)}, 0)"


def normalized_text(text: str) -> str:
    """Return SQL for the :func:`normalized_words` of a text, separated by one or more spaces.

    The regex matches whole spans between punctuation, which is much cheaper than one match per word.
    """
    return f"concat_ws(' ', regexp_extract_all(lower({text}), {literal(_CLAUSE_PATTERN)}, 1))"


def once(expression: str, name: str) -> str:
    """Return SQL for a column evaluated once per row. Use at most one per ``select``.

    The optimizer would inline a plain column's expression into the filters and lambdas that use
    it, so a text would be tokenized again for each of its words.
    """
    return f"explode(array({expression})) AS {name}"
