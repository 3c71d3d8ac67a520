"""Flatten JSON responses from the price APIs into typed observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellstar.functions.sql import column_map, literal, aliased_columns
from wellstar.functions.text import parse_decimal, parse_iso_day, strip
from wellstar.operators.rows import prevent_filter_pushdown

GAS_PRICE_UNIT = "GJ"


def scan_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses saved as `<feed>/<arrival sequence number>.json` into price feed rows."""
    files_df = spark.read.text(f"{folder}/*/*.json", wholetext=True)
    return files_df.select(
        *aliased_columns(
            response_no="bigint(substring_index(_metadata.file_name, '.', 1))",
            feed="split_part(_metadata.file_path, '/', -2)",
            body="value",
        )
    )


def _parse_as_json_array(text: str, schema: str) -> str:
    return f"from_json(concat('[', {text}, ']'), 'array<{schema}>', map('allowSingleQuotes', 'false'))"


def _is_single_json_value(body: str) -> str:
    """Return a SQL predicate checking that the body is exactly one JSON value.

    Spark ignores trailing content after the first value. To detect it, parse the body inside an array
    followed by a sentinel, which must come back as the second element. The sentinel is the body's own
    hash, which the body cannot contain.
    """
    with_sentinel = _parse_as_json_array(
        f"""{body}, ',"', md5({body}), '"' """, "string"
    )
    return f"get({with_sentinel}, 1) = md5({body})"


def _elements(body: str) -> str:
    return f"""CASE
        WHEN feed IN ('oil', 'gas') THEN get({_parse_as_json_array(body, "array<string>")}, 0)
        WHEN feed = 'fx'
        THEN get({_parse_as_json_array(body, "struct<observations: array<string>>")}, 0).observations END"""


def _get_entry_value(name: str) -> str:
    """Return a SQL expression that looks up `name` in an entry, ignoring whitespace around keys."""
    return (
        f"try_element_at(filter(members, m -> {strip('m.key')} = '{name}'), -1).value"
    )


def _parse_entries(responses_df: DataFrame) -> DataFrame:
    """Explode each response array into one row per JSON object.

    Elements are parsed independently, so a malformed one does not affect the others.

    Spark returns elements unquoted, so a string containing a serialized object looks like a real object.
    Its keys use escaped quotes, however, so a copy of the body with escapes masked tells the two apart.
    """
    masked_elements = _elements(f"regexp_replace(body, {literal(r'\\.')}, '_')")
    objects = f"""CASE WHEN {_is_single_json_value("body")} THEN zip_with(
        {_elements("body")}, {masked_elements}, (entry, bare) -> IF(contains(bare, '"'), entry, NULL)) END"""
    entries_df = responses_df.selectExpr(
        "response_no", "feed", f"posexplode_outer({objects}) AS (entry_no, entry)"
    )
    return entries_df.withColumns(
        column_map(members="map_entries(from_json(entry, 'map<string,string>'))")
    )


def price_observations(responses_df: DataFrame) -> DataFrame:
    """Return one row per entry with a valid date and value, skipping malformed responses.

    Fails at evaluation time if a gas price uses a unit other than gigajoules, since every
    revenue figure would otherwise be silently off by the conversion factor.
    """
    extracted_df = _parse_entries(responses_df).withColumns(
        column_map(
            series=f"""CASE feed WHEN 'fx' THEN 'USDCAD' WHEN 'gas' THEN 'GAS'
                ELSE upper({strip(_get_entry_value("Type"))}) END""",
            day=f"IF(feed = 'fx', get_json_object(entry, '$.d'), {_get_entry_value('Date')})",
            value=f"IF(feed = 'fx', get_json_object(entry, '$.FXUSDCAD.v'), {_get_entry_value('Value')})",
            unit=f"IF(feed = 'gas', {strip(_get_entry_value('Unit'))}, NULL)",
        )
    )
    typed_df = extracted_df.withColumns(
        column_map(obs_day=parse_iso_day("day"), number=parse_decimal("value"))
    )
    validated_df = typed_df.withColumns(column_map(obs_value=f"""IF(
                number IS NOT NULL AND unit <> '' AND NOT contains(unit, '{GAS_PRICE_UNIT}'),
                raise_error(format_string(
                    'Response %d prices gas in %s, not per {GAS_PRICE_UNIT}', response_no, unit)),
                number)"""))
    return (
        prevent_filter_pushdown(validated_df, "series", "obs_day", "obs_value")
        .filter("obs_day IS NOT NULL AND obs_value IS NOT NULL")
        .selectExpr("response_no", "entry_no", "feed", "series", "obs_day", "obs_value")
    )
