"""Data quality reports and cleaning audits. All take the raw registry as input."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron import schema
from geopadron.functions.fields import serial_to_date, well_formed_curp
from geopadron.functions.text import is_blank
from geopadron.operators.cleaning import select_cleaned_columns
from geopadron.rules import DEFAULT_RULES, Rules
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import (
    evaluated_once,
    materialize,
    materialize_with_metrics,
)
from geopadron.scaling.windows import first_rows, with_window_columns, top_rows
from geopadron.schema import ADDRESS, RAW_COLUMNS

# Maps each raw column that has a cleaning rule to its cleaned column name.
CLEANED_FIELDS = {
    schema.raw_name(header): schema.working_name(schema.published_name(header))
    for header in schema.REQUIRED_HEADERS
    if header not in schema.DROPPED_HEADERS
}
# Columns that a spreadsheet export may have coerced to floats.
NUMERIC_FIELDS = (
    "telefono",
    "celular",
    "codigopostal",
    "numext",
    "numint",
    "idparentesco",
)
MAX_AGE_DAYS = 40_000


def profile_columns(
    registry: DataFrame, fields: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Profile each column: null, blank, distinct and non-ASCII counts, maximum length and most frequent value."""
    value_counts = (
        registry.unpivot([], list(fields), "field", "value")
        .groupBy("field", "value")
        .count()
    )
    profile = (
        value_counts.withColumn("blank", is_blank("value"))
        .groupBy("field")
        .agg(
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_cells"),
            F.expr(
                "sum(count) FILTER (WHERE value IS NOT NULL AND blank) AS blank_cells"
            ),
            F.expr("count(value) AS distinct_values"),
            F.expr(
                "sum(count) FILTER (WHERE octet_length(value) > length(value)) AS non_ascii_cells"
            ),
            F.expr("max(length(value)) AS max_length"),
            F.expr(
                "(min(struct(-count, value)) FILTER (WHERE value IS NOT NULL)).value AS top_value"
            ),
            F.expr("max(count) FILTER (WHERE value IS NOT NULL) AS top_count"),
        )
    )
    count_cols = [
        "null_cells",
        "blank_cells",
        "distinct_values",
        "non_ascii_cells",
        "top_count",
    ]
    return _ensure_all_fields(profile, fields).fillna(0, count_cols)


def audit_cleaning(registry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the values per field that were already missing, or that cleaning blanked, left unchanged or changed."""
    outcomes = ("absent", "blanked", "unchanged", "changed")
    counts = (
        F.expr(f"count_if(outcome = '{outcome}') AS {outcome}") for outcome in outcomes
    )
    return _ensure_all_fields(
        _cell_outcomes(registry, rules).groupBy("field").agg(*counts), CLEANED_FIELDS
    ).fillna(0)


def rejected_values(
    registry: DataFrame, top_n: int = 20, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``top_n`` raw values per field that cleaning blanks most often."""
    blanked = _cell_outcomes(registry, rules).filter("outcome = 'blanked'")
    counts = blanked.groupBy("field", "raw_value").agg(F.count("*").alias("records"))
    ranked = top_rows(
        counts, ["field"], [F.desc("records"), "raw_value"], top_n, "value_rank"
    )
    return ranked.select("field", "value_rank", "raw_value", "records")


def compare_rules(
    registry: DataFrame, old_rules: Rules, new_rules: Rules, fields: Sequence[str]
) -> DataFrame:
    """Return (record_id, field, old_value, new_value) where two rule sets disagree, in one scan without a join."""
    baseline = select_cleaned_columns(
        registry, "record_id", *fields, rules=old_rules, raw=F.struct(*CLEANED_FIELDS)
    )
    raw_with_baseline = baseline.select(
        "record_id", "raw.*", F.struct(*fields).alias("old")
    )
    return _diff_fields(
        select_cleaned_columns(
            raw_with_baseline, "record_id", "old", *fields, rules=new_rules
        ),
        ["record_id"],
        fields,
    )


def validate_records(registry: DataFrame) -> DataFrame:
    """Return (record_id, check_name) for each CURP or date check that a record fails."""
    parsed = registry.select(
        "record_id",
        "uploaded_at",
        F.expr("coalesce(trim(identificador), '') != '' AS has_id"),
        well_formed_curp("identificador").alias("curp"),
        serial_to_date("fechanacimiento").alias("born"),
        serial_to_date("fecharegistro").alias("enrolled"),
    )
    checks = {
        "id_missing": "NOT has_id",
        "id_malformed": "has_id AND curp IS NULL",
        "id_birth_mismatch": "int(substr(curp, 5, 6)) != year(born) % 100 * 10000 + month(born) * 100 + day(born)",
        "born_after_enrolment": "born > enrolled",
        "implausible_age": f"datediff(enrolled, born) > {MAX_AGE_DAYS}",
        "enrolled_after_upload": "enrolled > date(uploaded_at)",
    }
    checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    check_results = evaluated_once(parsed).selectExpr(
        "record_id", f"explode(array({checks_sql})) AS check_name"
    )
    return check_results.filter("check_name IS NOT NULL")


def score_uploads(registry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the rows with each type of data quality issue per uploaded file."""
    has_decimals = F.expr(
        " OR ".join(rf"{name} RLIKE r'^[0-9]++\.0\z'" for name in NUMERIC_FIELDS)
    )
    required_cols = (
        ADDRESS,
        "telefono",
        "celular",
        "correo",
        "nombre_completo",
        "fecha_nacimiento",
        "fecha_registro",
    )
    records = select_cleaned_columns(
        registry,
        "source_file",
        "uploaded_at",
        *required_cols,
        has_decimals=has_decimals,
        rules=rules,
    )
    return records.groupBy("source_file", "uploaded_at").agg(
        F.expr("count(*) AS records"),
        F.count_if(F.col(ADDRESS) == rules.bare_address).alias("no_address"),
        F.expr(
            "count_if(telefono = '' AND celular = '' AND correo = '') AS no_contact"
        ),
        F.expr("count_if(nombre_completo IS NULL) AS no_full_name"),
        F.expr(
            "count_if(fecha_nacimiento IS NULL OR fecha_registro IS NULL) AS no_date"
        ),
        F.expr("count_if(has_decimals) AS float_damage"),
    )


def suggest_postal_codes(
    registry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For records with a neighbourhood but no postal code, suggest the mode of their street or neighbourhood."""
    records = select_cleaned_columns(
        registry, "record_id", "colonia", "calle", "codigo_postal", rules=rules
    )
    records = materialize(records.filter("colonia != ''"))
    # An empty street is the key for the neighbourhood-level fallback.
    exploded = records.withColumn(
        "calle", F.expr("explode(array_distinct(array(calle, '')))")
    )
    top_codes = (
        exploded.filter("codigo_postal != ''")
        .groupBy("colonia", "calle", "codigo_postal")
        .count()
        .groupBy("colonia", "calle")
        .agg(
            F.expr(
                "min(struct(-count, codigo_postal)).codigo_postal AS suggested_code"
            ),
            F.max("count").alias("votes"),
            F.sum("count").alias("donors"),
        )
    )
    candidates = skew_join(
        exploded.filter("codigo_postal = ''"), top_codes, ["colonia", "calle"], "left"
    )
    return first_rows(
        candidates, ["record_id"], [F.isnull("donors"), F.desc("calle")]
    ).selectExpr(
        "record_id",
        "CASE WHEN donors IS NULL THEN 'none' WHEN calle = '' THEN 'neighbourhood' ELSE 'street' END AS basis",
        "suggested_code",
        "coalesce(votes, 0) AS votes",
        "coalesce(donors, 0) AS donors",
    )


def find_changed_cells(registry: DataFrame) -> DataFrame:
    """Find the raw values that changed between consecutive versions of a source row."""
    row_key = ["source_file", "source_row"]
    order_cols = ["uploaded_at", "record_id"]
    # Filter to re-uploaded rows first: they are rare, and finding them reads only two narrow columns.
    reuploaded_keys = (
        registry.groupBy(*row_key).count().filter("count > 1").drop("count")
    )
    versions = materialize_with_metrics(
        skew_join(
            registry.select(*row_key, *order_cols, *RAW_COLUMNS),
            reuploaded_keys,
            row_key,
            "left_semi",
        )
    )
    with_previous = with_window_columns(
        versions, row_key, order_cols, lag={"old": F.struct("record_id", *RAW_COLUMNS)}
    )
    updates = with_previous.filter("old IS NOT NULL").withColumn(
        "previous_record_id", F.col("old.record_id")
    )
    return _diff_fields(updates, ["record_id", "previous_record_id"], RAW_COLUMNS)


def find_frequent_values(
    registry: DataFrame,
    fields: Sequence[str],
    min_support: float = 0.0015,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return (field, cleaned_value, records) for values with an estimated frequency of at least ``min_support``.

    Each task builds a frequent-items sketch per field, so only sketches are shuffled. The error in
    each count is at most ``min_support / 4`` times the number of records.
    """
    max_tracked = math.ceil(12 / min_support)
    top_k = math.ceil(1.5 / min_support)
    records = select_cleaned_columns(registry, *fields, rules=rules).withColumn(
        "part", F.spark_partition_id() % 256
    )
    unpivoted = records.unpivot("part", list(fields), "field", "value").fillna(
        "", "value"
    )
    sketches = unpivoted.groupBy("field", "part").agg(
        F.expr(f"approx_top_k_accumulate(value, {max_tracked}) AS sketch"),
        F.count("*").alias("total"),
    )
    merged = sketches.groupBy("field").agg(
        F.expr("approx_top_k_combine(sketch) sketch"), F.expr("sum(total) total")
    )
    items = merged.selectExpr(
        "field", "total", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    return items.filter(f"item != '' AND count >= {min_support} * total").selectExpr(
        "field", "item AS cleaned_value", "count AS records"
    )


def _cell_outcomes(registry: DataFrame, rules: Rules) -> DataFrame:
    """Return (field, raw_value, outcome) for every value in a column that has a cleaning rule."""
    records = select_cleaned_columns(
        registry, *CLEANED_FIELDS.values(), rules=rules, raw=F.struct(*CLEANED_FIELDS)
    )
    structs_sql = ", ".join(
        f"struct('{raw}' field, raw.{raw} raw_value, {cleaned} value)"
        for raw, cleaned in CLEANED_FIELDS.items()
    )
    outcome = F.when(is_blank("raw_value"), "absent").otherwise(
        F.expr(
            "CASE coalesce(value, '') WHEN '' THEN 'blanked' WHEN raw_value THEN 'unchanged' ELSE 'changed' END"
        )
    )
    return records.selectExpr(f"inline(array({structs_sql}))").select(
        "field", "raw_value", outcome.alias("outcome")
    )


def _diff_fields(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return one row per field whose value differs from the one in the ``old`` struct."""
    structs_sql = ", ".join(
        f"struct('{name}' AS field, old.{name} AS old_value, {name} AS new_value)"
        for name in fields
    )
    return df.selectExpr(*keys, f"inline(array({structs_sql}))").filter(
        "NOT old_value <=> new_value"
    )


def _ensure_all_fields(report: DataFrame, fields: Collection[str]) -> DataFrame:
    """Ensure the report has a row for each field, even if the registry is empty."""
    all_fields = report.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(fields))).alias("field")
    )
    return all_fields.join(report, "field", "left")
