"""Parse completeness reports: JSON with single-copy marker gene counts in a ``results`` object."""

from pyspark.sql import DataFrame

from strainlens.functions.numbers import parse_number
from strainlens.operators.relational import first_per_key

KIND = "completeness"

# Maps each marker gene class's column prefix to its name in reports.
MARKER_CLASSES = {
    "complete": "Complete",
    "single_copy": "Single copy",
    "multi_copy": "Multi copy",
    "fragmented": "Fragmented",
    "missing": "Missing",
}

# Maps each metric column to its field in ``results``.
JSON_FIELDS = {
    f"{prefix}_{suffix}": f"{name} {unit}"
    for prefix, name in MARKER_CLASSES.items()
    for suffix, unit in (("pct", "percentage"), ("count", "BUSCOs"))
}
METRICS_SCHEMA = ", ".join(
    f"{prefix}_pct double, {prefix}_count bigint" for prefix in MARKER_CLASSES
)

_JSON_INTEGER = r"-?(?:0|[1-9]\d*)"
_JSON_NUMBER = rf"{_JSON_INTEGER}(?:\.\d+)?(?:[eE][+-]?\d+)?"
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"

# Read fields as strings so that quoted numbers are kept and one malformed value does not invalidate the others.
_RESULTS_SCHEMA = f"results struct<{', '.join(f'`{field}`: string' for field in JSON_FIELDS.values())}>"
_RESULTS = f"from_json(content, '{_RESULTS_SCHEMA}', {_STRICT_JSON_OPTIONS}).results"

# An object read as a string yields its raw JSON. Mask leading braces in strings so they are not mistaken for objects.
_SANITISED_CONTENT = r"""regexp_replace(content, r'"(?:\{|\\[u]007[bB])', '"_')"""

# Spark's parser ignores anything after the first JSON value. To detect trailing data, wrap the content in an
# array followed by a sentinel, which parses as the second element only if the content is exactly one value.
_SENTINEL = "string(xxhash64(content))"
_WRAPPED_JSON = f"""concat('{{"parts":[', {_SANITISED_CONTENT}, ',{{"results":"', {_SENTINEL}, '"}}]}}')"""
IS_VALID = f"""(exists(
    array(from_json({_WRAPPED_JSON}, 'parts array<struct<results: string>>, broken string', {_STRICT_JSON_OPTIONS})),
    json -> json.broken IS NULL
            AND get(json.parts, 1).results = {_SENTINEL}
            AND startswith(get(json.parts, 0).results, '{{')) IS TRUE)"""


def with_metrics(reports: DataFrame) -> DataFrame:
    """Replace ``content`` with the ten metric columns. Missing fields and invalid JSON numbers become null."""

    def metric_expr(column: str) -> str:
        field = f"results.`{JSON_FIELDS[column]}`"
        is_count = column.endswith("_count")
        return (
            parse_number(field, _JSON_INTEGER, "bigint")
            if is_count
            else parse_number(field, _JSON_NUMBER)
        )

    parsed = reports.selectExpr("* EXCEPT (content)", f"{_RESULTS} AS results")
    return parsed.selectExpr(
        "* EXCEPT (results)",
        *(f"{metric_expr(column)} AS {column}" for column in JSON_FIELDS),
    )


def first_reports(quality_reports: DataFrame) -> DataFrame:
    """Return the metrics from each sample's earliest valid completeness report."""
    valid = with_metrics(quality_reports.filter(f"kind = '{KIND}' AND {IS_VALID}"))
    return first_per_key(valid, ["sample_id"], "written_at", "report_id").selectExpr(
        "sample_id", *JSON_FIELDS
    )


def report_text() -> str:
    """Return a SQL expression that formats the metric columns as a completeness report."""
    fields = ", ".join(
        f"{column} AS `{field}`" for column, field in JSON_FIELDS.items()
    )
    return f"to_json(struct(struct({fields}) AS results), map('pretty', 'true'))"
