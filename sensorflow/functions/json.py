"""Column expressions over JSON values held as Spark variants.

Webhook bodies are open-ended JSON, and what matters is often whether a key is
*present* (a JSON null counts) and what JSON type its value has, which a fixed
``from_json`` schema cannot tell apart. These helpers work on
``try_parse_json`` variants and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON types (as ``schema_of_variant`` names them) that hold a number.
NUMERIC_TYPE_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
INTEGER_TYPE_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def parse(text: Column | str) -> Column:
    """Text to a variant; NULL when it is not JSON. A repeated key keeps its last value
    (``spark.sql.variant.allowDuplicateKeys``).

    Spark's parser stops after the first value and ignores what follows. So the
    text is parsed as the first item of an array whose second item is the text's
    own digest: any trailing text breaks the array or moves the digest.
    """
    text = F.col(text) if isinstance(text, str) else text
    digest = F.md5(text)
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    return F.when(F.try_variant_get(items, "$[1]", "string") == digest, F.try_variant_get(items, "$[0]", "variant"))


def field(v: Column, path: str) -> Column:
    """The value at ``path`` as a variant; SQL NULL when the key is missing."""
    return F.try_variant_get(v, path, "variant")


def present(v: Column) -> Column:
    """True when a value exists, including a JSON null."""
    return v.isNotNull()


def json_type(v: Column, t: Column | None = None) -> Column:
    """The JSON type name: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN or VOID (JSON null); NULL when the value is missing.
    ``t`` is the type when a column already holds it."""
    return t if t is not None else F.schema_of_variant(v)


def is_object(v: Column, t: Column | None = None) -> Column:
    return F.coalesce(json_type(v, t).startswith("OBJECT"), F.lit(False))


def is_array(v: Column, t: Column | None = None) -> Column:
    return F.coalesce(json_type(v, t).startswith("ARRAY"), F.lit(False))


def is_json_null(v: Column, t: Column | None = None) -> Column:
    return F.coalesce(json_type(v, t) == "VOID", F.lit(False))


def is_string(v: Column, t: Column | None = None) -> Column:
    return F.coalesce(json_type(v, t) == "STRING", F.lit(False))


def is_boolean(v: Column, t: Column | None = None) -> Column:
    return F.coalesce(json_type(v, t) == "BOOLEAN", F.lit(False))


def is_number(v: Column, t: Column | None = None) -> Column:
    return F.coalesce(json_type(v, t).rlike(NUMERIC_TYPE_PATTERN), F.lit(False))


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def as_long(v: Column) -> Column:
    return F.try_variant_get(v, "$", "bigint")


def as_text(v: Column, t: Column | None = None) -> Column:
    """A JSON string as its text; any other value as JSON text."""
    return F.when(is_string(v, t), F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))


def is_whole_number(v: Column, t: Column | None = None) -> Column:
    """A JSON number without a fractional part (55 and 55.0, not 65.5)."""
    integral = F.coalesce(json_type(v, t).rlike(INTEGER_TYPE_PATTERN), F.lit(False))
    whole = as_long(v).isNotNull() & (as_double(v) == as_long(v).cast("double"))
    return integral | (is_number(v, t) & F.coalesce(whole, F.lit(False)))


def is_falsy(v: Column, t: Column | None = None) -> Column:
    """Missing, JSON null, false, a zero number, "", [] or {}."""
    t = json_type(v, t)
    text = F.to_json(v)
    return (
        v.isNull()
        | (t == "VOID")
        | ((t == "BOOLEAN") & (text == "false"))
        | (t.rlike(NUMERIC_TYPE_PATTERN) & (as_double(v) == 0.0))
        | ((t == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
        | (t.startswith("ARRAY") & (text == "[]"))
        | (t.startswith("OBJECT") & (text == "{}"))
    )


def text_or_default(v: Column, default: str, t: Column | None = None) -> Column:
    """The value as text, or ``default`` when it is missing or falsy."""
    return F.when(F.coalesce(is_falsy(v, t), F.lit(True)), F.lit(default)).otherwise(as_text(v, t))


def array_contains_text(v: Column, item: str) -> Column:
    """Whether a JSON array holds the string ``item``."""
    items = F.try_variant_get(v, "$", "array<variant>")
    match = F.exists(items, lambda x: is_string(x) & (F.try_variant_get(x, "$", "string") == F.lit(item)))
    return F.coalesce(match, F.lit(False))
