"""Typing and truthiness of schemaless JSON values, using Spark's VARIANT type.

Strict parsing: malformed text, non-standard literals and repeated keys give NULL.

Type tests work on a *kind* column, Spark's type name of the value from ``schema_of_variant``
('STRING', 'BIGINT', 'DECIMAL(3,1)', 'OBJECT<..>', 'VOID' for JSON null, 'MISSING' for an absent
field).  :func:`with_fields` computes each field's value and kind once in its own projection;
the rules then only read those columns, so the type probe is not repeated per branch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_json_strict(text: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL for malformed text or a repeated key at any depth.

    The parser stops after the first value, so the text is parsed as the first of two array elements,
    the other being its hash: anything left over in the text breaks the array or moves the hash.
    """
    mark = F.xxhash64(text).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")))

    def only_value(parsed: Column) -> Column:
        whole = (F.try_variant_get(parsed, "$[1]", "string") == mark) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(parsed, "$[0]", "variant"))

    return F.element_at(F.transform(F.array(pair), only_value), 1)


def field_value(v: Column, name: str) -> Column:
    """A top-level field of a VARIANT object as a VARIANT (SQL NULL when absent)."""
    path = f"$.{name}" if name.isidentifier() else f"$['{name}']"
    return F.try_variant_get(v, path, "variant")


def json_kind(v: Column) -> Column:
    """Spark's type name of a VARIANT value; 'MISSING' for SQL NULL and 'VOID' for JSON null."""
    return F.when(v.isNull(), F.lit("MISSING")).otherwise(F.schema_of_variant(v))


def is_object(v: Column) -> Column:
    """True for a JSON object, without computing the object's full schema."""
    return F.try_variant_get(v, "$", "struct<_probe:int>").isNotNull()


def with_fields(df: DataFrame, source: str, names: Sequence[str], prefix: str = "_f_") -> DataFrame:
    """Add ``<prefix><name>`` (VARIANT) and ``<prefix><name>_k`` (kind) for each top-level field."""
    df = df.withColumns({f"{prefix}{n}": field_value(F.col(source), n) for n in names})
    return df.withColumns({f"{prefix}{n}_k": json_kind(F.col(f"{prefix}{n}")) for n in names})


def type_of_kind(kind: Column) -> Column:
    """JSON type of a kind: string, number, boolean, null, array or object (NULL when missing)."""
    return (F.when(kind == "MISSING", F.lit(None).cast("string"))
            .when(kind == "VOID", "null")
            .when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("ARRAY"), "array")
            .when(kind.startswith("OBJECT"), "object")
            .otherwise("number"))


def json_type_name(v: Column) -> Column:
    """JSON type of a VARIANT value (for one-off use; prefer :func:`with_fields` for many)."""
    return type_of_kind(json_kind(v))


def is_number_kind(kind: Column) -> Column:
    """True for any JSON number kind (integer, decimal or floating)."""
    return kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")


def is_integer_kind(kind: Column) -> Column:
    """A JSON number with an integral value (Spark types it as an integer or DECIMAL(p,0))."""
    return kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")


def is_truthy(v: Column, kind: Column) -> Column:
    """JavaScript truthiness: missing, null, "", 0 and false are falsy; all else is truthy,
    including "0", " ", [] and {}."""
    return (F.when(kind.isin("MISSING", "VOID"), F.lit(False))
            .when(kind == "STRING", F.variant_get(v, "$", "string") != "")
            .when(kind == "BOOLEAN", F.variant_get(v, "$", "boolean"))
            .when(is_number_kind(kind), F.try_variant_get(v, "$", "double") != 0)
            .otherwise(F.lit(True)))


def json_text(v: Column, kind: Column) -> Column:
    """A value as text: a JSON string as its value, anything else as its JSON text."""
    return F.when(kind == "STRING", F.variant_get(v, "$", "string")).otherwise(F.to_json(v))


def default_when_falsy(v: Column, kind: Column, default: str) -> Column:
    """The value as text when truthy, else ``default`` (missing, null, "", 0 and false are falsy)."""
    return F.when(is_truthy(v, kind), json_text(v, kind)).otherwise(F.lit(default))


def object_fields(v: Column) -> Column:
    """The top-level fields of a VARIANT object as ``map<string, variant>`` (NULL otherwise).

    Works on the already-parsed value, so the JSON text is not parsed a second time.
    """
    return F.try_variant_get(v, "$", "map<string,variant>")


def override_fields(fields: Column, overrides: dict[str, Column]) -> Column:
    """JSON object text of an object's fields with the named fields set; others pass through.

    ``fields`` is a ``map<string, variant>`` column (see :func:`object_fields`, or ``from_json``
    of object text); values of ``overrides`` are any columns (rendered as JSON).
    """
    kept = F.map_filter(fields, lambda k, _: ~k.isin(*overrides))
    given = F.from_json(F.to_json(F.struct(*[c.alias(n) for n, c in overrides.items()])), "map<string,variant>")
    return F.to_json(F.map_concat(kept, given))
