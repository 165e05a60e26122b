"""Detect ID columns and generate new IDs in the same format."""

from dataclasses import dataclass

from understudy.functions.sql import literal

# Supported ID formats, keyed by length in characters.
PATTERN_BY_LENGTH = {32: "hash32", 36: "uuid", 64: "hash64"}
OTHER_PATTERN = "custom"


def is_id_name(column_name: str) -> bool:
    """Return whether a string column looks like an ID, based only on its name."""
    name = column_name.lower()
    return "_id" in name or name.endswith("id")


def id_pattern_for_length(length: str) -> str:
    """Return SQL that maps an ID length to its pattern name."""
    branches = " ".join(
        f"WHEN {size} THEN '{name}'" for size, name in PATTERN_BY_LENGTH.items()
    )
    return f"CASE {length} {branches} ELSE '{OTHER_PATTERN}' END"


@dataclass(frozen=True)
class IdSpec:
    """The parameters needed to generate a column's IDs reproducibly."""

    pattern: str
    salt: int

    def mint(self, *key: str) -> str:
        """Return SQL that generates a deterministic ID from the row key."""
        parts = ", ".join(f"string({part})" for part in key)
        hash_input = f"concat_ws('|', '{self.salt}', {parts})"
        if self.pattern == "hash64":
            return f"sha2({hash_input}, 256)"
        if self.pattern == "uuid":
            variant_index = (
                f"int(pmod(xxhash64({literal(self.salt)}, {', '.join(key)}), 4))"
            )
            return _format_uuid(f"md5({hash_input})", variant_index)
        return f"md5({hash_input})"


def _format_uuid(digits: str, variant_index: str) -> str:
    """Format 32 hex digits as a UUID v4, setting hyphens, variant and version right to left."""
    variant = f"elt({variant_index} + 1, '-8', '-9', '-a', '-b')"
    edits = [("'-'", 21, 0), (variant, 17, 1), ("'-4'", 13, 1), ("'-'", 9, 0)]
    for text, position, replace_length in edits:
        digits = (
            f"overlay({digits} PLACING {text} FROM {position} FOR {replace_length})"
        )
    return digits
