"""Settlement documents: strict JSON parsing and typed path reads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Paths of the settlement document and the types they are read as.
SETTLEMENT_PATHS = {
    "settlement_id": ("$.settlement_id", "string"),
    "batch_date": ("$.batch.batch_date", "date"),
    "processor": ("$.batch.processor", "string"),
    "account_id": ("$.account.id", "string"),
    "risk_band": ("$.account.risk_band", "string"),
    "gross_gbp": ("$.amounts.gross", "decimal(12,2)"),
    "fees_gbp": ("$.amounts.fees", "decimal(12,2)"),
    "is_reconciled": ("$.reconciled", "boolean"),
    "reason_codes": ("$.reason_codes", "array<string>"),
}


def is_blank(payload: Column) -> Column:
    """Empty or white-space-only lines, which loads skip."""
    return payload.rlike(r"^\s*$")


def _marker(payload: Column) -> Column:
    return F.hex(F.xxhash64(payload))


def parse_document(payload: Column) -> Column:
    """The line parsed as the first element of a JSON array, as a variant; NULL when not valid JSON.

    A bare parse would silently ignore text after the first value. Here a marker made
    from the line follows it, so a line that closes the array or adds a
    value puts something else in the marker's place. Objects with a repeated
    key are invalid. Paths are then read below ``$[0]`` (see ``get``).
    """
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"'), _marker(payload), F.lit('"]')))


def is_single_value(payload: Column, document: Column) -> Column:
    """True when the wrapped parse holds exactly one JSON value taken from the whole line."""
    marked = F.try_variant_get(document, "$[1]", "string") == _marker(payload)
    return F.coalesce(marked & F.variant_get(document, "$[2]", "variant").isNull(), F.lit(False))


def root(document: Column) -> Column:
    """The document itself, as a variant."""
    return F.variant_get(document, "$[0]", "variant")


def is_json_false(document: Column, path: str) -> Column:
    """Whether the path holds JSON false itself, not a text or number that casts to it."""
    return F.coalesce(F.to_json(F.try_variant_get(document, "$[0]" + path[1:], "variant")) == "false", F.lit(False))


def get(document: Column, path: str, data_type: str) -> Column:
    """Read a ``$.``-path of the document as a type; absent paths, JSON null and
    uncastable values give NULL, as does any path of a document that is not an object."""
    return F.try_variant_get(document, "$[0]" + path[1:], data_type)
