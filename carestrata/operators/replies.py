"""Parse raw model replies into records, feature rows, outcomes and rule violations."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    size,
    struct,
    transform,
    when,
)

from carestrata.functions import strict_json
from carestrata.functions.names import stable_id
from carestrata.functions.values import symptom_name
from carestrata.operators.sizing import spread
from carestrata.schema import FEATURES


class ScalarField(NamedTuple):
    """Mapping from a scalar JSON field in a reply to a feature."""

    key: str
    feature_type: str
    feature_name: str
    unit: str | None = None
    keeps_zero: bool = False


# The feature vocabulary. Reply keys are case-sensitive.
SCALAR_FIELDS = (
    ScalarField("Age", "demographic", "age", "years"),
    ScalarField("Gender", "demographic", "gender"),
    ScalarField("Height", "demographic", "height"),
    ScalarField("Weight", "demographic", "weight"),
    ScalarField("diagnosis", "diagnosis", "primary_diagnosis"),
    ScalarField("risk_score", "risk", "risk_score", "probability", keeps_zero=True),
    ScalarField("medical_department", "category", "medical_department"),
)
SYMPTOM_TYPE = "symptom"
SYMPTOM_UNIT = "severity_score"
NO_SEVERITY = "None"
EXTRACTION_METHOD = "hosted-llm"

# The departments that the model must choose from.
DEPARTMENTS = (
    "Cardiology",
    "Neurology",
    "Orthopedics / Musculoskeletal",
    "Pulmonology",
    "Gastroenterology",
    "Endocrinology",
    "Oncology",
    "Dermatology",
    "Infectious Diseases",
    "Psychiatry / Behavioral",
    "Obstetrics / Gynecology",
    "Radiology",
)

OUTCOMES = (
    "ok",
    "read_error",
    "blank",
    "model_error",
    "bad_json",
    "no_features",
    "rejected",
)
CALL_RESULTS = ("failed", "bad_json", "parsed")

# Ids of new calls are hashes and may collide, so the composite key also includes the note id.
CALL_KEY = ["reply_id", "health_data_id"]


def deduplicate_calls(replies: DataFrame) -> DataFrame:
    return spread(replies, CALL_KEY).dropDuplicates(CALL_KEY)


def get_latest_calls(
    replies: DataFrame, key_column: str = "health_data_id"
) -> DataFrame:
    """Return the latest call for each value of `key_column`. The highest `reply_id` breaks ties."""
    order_columns = ["replied_at", "reply_id"]
    other_columns = [
        column
        for column in replies.columns
        if column not in (key_column, *order_columns)
    ]
    latest = F.max(struct(*order_columns, *other_columns)).alias("newest")
    return (
        spread(replies, [key_column])
        .groupBy(key_column)
        .agg(latest)
        .select(key_column, "newest.*")
    )


def with_answer(replies: DataFrame) -> DataFrame:
    """Add `answer`, the reply's type-tagged values, or null if the reply is not a single strict JSON object."""
    keys = [field.key for field in SCALAR_FIELDS] + ["symptoms"]
    return replies.select(
        "*", strict_json.parse_object_fields("reply", keys).alias("answer")
    )


def parse(replies: DataFrame) -> DataFrame:
    """Parse each reply into a `status`, seven string fields and an array of symptoms sorted by name."""

    def to_scalar_text(value: Column) -> Column:
        return when(~strict_json.is_container(value), strict_json.as_text(value))

    def to_symptom_struct(entry: Column) -> Column:
        return struct(
            entry["key"].alias("name"), to_scalar_text(entry["value"]).alias("severity")
        )

    status = when(isnull("reply"), "no_reply").when(isnull("answer"), "bad_json")
    values = array(*(f"answer.{field.key}" for field in SCALAR_FIELDS))
    return (
        with_answer(replies)
        .withColumns(
            {
                "status": status.otherwise("ok"),
                "texts": transform(values, to_scalar_text),
                "symptoms": transform(_symptom_entries(), to_symptom_struct),
            }
        )
        .selectExpr(
            *CALL_KEY,
            "status",
            *(
                f"texts[{i}] AS {field.key.lower()}"
                for i, field in enumerate(SCALAR_FIELDS)
            ),
            "symptoms",
        )
    )


def extract_scalar_features(replies: DataFrame) -> DataFrame:
    """Return one feature row per reply and usable scalar field. Lengths are not validated."""
    parsed = with_answer(replies).withColumn("features", _scalar_feature_array())
    return feature_rows(parsed, "reply_id")


def extract_symptom_features(replies: DataFrame) -> DataFrame:
    """Return one feature row per reply and symptom, deduplicated after normalisation."""
    parsed = with_answer(replies).withColumn("features", _symptom_feature_array())
    return feature_rows(parsed, "reply_id").dropDuplicates([*CALL_KEY, "feature_id"])


def count_symptom_spellings(replies: DataFrame) -> DataFrame:
    """Return each raw symptom spelling with its normalised feature name and occurrence count."""
    return (
        with_answer(replies)
        .select(explode(_symptom_entries()["key"]).alias("spelling"))
        .groupBy("spelling")
        .agg(
            symptom_name("spelling").alias("feature_name"),
            F.count("*").alias("replies"),
        )
    )


def evaluate_replies(replies: DataFrame) -> DataFrame:
    """Add each reply's `features` array and `outcome`.

    If any name or value exceeds the feature store's length limit, the whole reply is rejected, never truncated.
    """
    exceeds_max_length = " OR ".join(
        f"char_length(feature.{column}) > {FEATURES.field(column).max_length}"
        for column in ("feature_name", "feature_value")
    )
    outcome = (
        when(isnull("reply"), "model_error")
        .when(isnull("answer"), "bad_json")
        .when(size("features") == 0, "no_features")
        .when(expr(f"exists(features, feature -> {exceeds_max_length})"), "rejected")
        .otherwise("ok")
    )
    # Use a single-row generator so that filters on the outcome do not recompute the array.
    features = explode(array(concat(_scalar_feature_array(), _symptom_feature_array())))
    return (
        with_answer(replies)
        .withColumn("features", features)
        .withColumn("outcome", outcome)
    )


def feature_rows(replies: DataFrame, *columns: str) -> DataFrame:
    """Explode `features`, keeping `columns`, and derive `feature_id` from the note id, type, name and value."""
    feature_columns = ["feature_type", "feature_name", "feature_value"]
    feature_id = stable_id("health_data_id", *feature_columns).alias("feature_id")
    # A plain `inline` would make Catalyst add a size filter that evaluates the array two more times.
    return (
        replies.select(*columns, "health_data_id", inline_outer("features"))
        .filter("feature_type IS NOT NULL")
        .select(*columns, "health_data_id", feature_id, *feature_columns, "unit")
    )


def note_outcomes(texts: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the extraction outcome of each loaded note. Expects at most one call per note.

    Also returns the call's `reply_id` and `model_version`, and the `features` of an `ok` note.
    """
    evaluated_replies = evaluate_replies(calls).select(
        *CALL_KEY, "model_version", "outcome", "features"
    )
    return (
        texts.select("health_data_id", "status")
        .join(evaluated_replies, "health_data_id", "left")
        .withColumn("outcome", note_outcome())
        .selectExpr(
            "health_data_id",
            "outcome",
            "IF(status = 'ok', reply_id, NULL) AS reply_id",
            "model_version",
            "IF(outcome = 'ok', features, NULL) AS features",
        )
    )


def note_outcome() -> Column:
    """Derive a note's outcome from the `status` of its text and the `outcome` of its call, if any."""
    return (
        when(col("status") == "ok", coalesce("outcome", lit("model_error")))
        .when(col("status") == "blank", "blank")
        .otherwise("read_error")
    )


def get_earliest_features(evaluated_replies: DataFrame) -> DataFrame:
    """Deduplicate the features of `ok` replies, keeping the timestamp and metadata of the earliest reply."""
    features = feature_rows(
        evaluated_replies.filter("outcome = 'ok'"),
        "replied_at",
        "reply_id",
        "model_version",
    )
    earliest = F.min(
        struct(*(column for column in features.columns if column != "feature_id"))
    )
    return (
        features.groupBy("feature_id")
        .agg(earliest.alias("first"))
        .select("feature_id", "first.*")
        .withColumnRenamed("replied_at", "created_timestamp")
    )


def find_rule_violations(replies: DataFrame) -> DataFrame:
    """Count violations of the prompt's rules: scores from 0 to 1, symptoms as an object, and an allowed department."""

    def is_invalid_score(value: Column) -> Column:
        in_range = strict_json.as_number(value).between(0, 1)
        return value.isNotNull() & ~in_range.eqNullSafe(True)

    violations_by_rule = {
        "risk_score": is_invalid_score(col("answer.risk_score")),
        "symptoms": ~strict_json.is_object(col("answer.symptoms")),
        "severity": size(
            F.filter(_symptom_entries(), lambda entry: is_invalid_score(entry["value"]))
        ),
        "medical_department": isnotnull("answer.medical_department")
        & ~strict_json.as_text(col("answer.medical_department")).isin(*DEPARTMENTS),
    }
    counts = map_from_arrays(
        lit(list(violations_by_rule)),
        array(*(count.cast("int") for count in violations_by_rule.values())),
    )
    return (
        with_answer(replies)
        .select(
            "reply_id",
            "model_version",
            explode(counts).alias("rule_name", "violations"),
        )
        .filter("violations > 0")
        .select("reply_id", "rule_name", "model_version", "violations")
    )


def classify_calls(calls: DataFrame) -> DataFrame:
    """Return each call's date, model version and `result`, which is one of `CALL_RESULTS`."""
    return with_answer(calls).selectExpr(
        *CALL_KEY,
        "CAST(replied_at AS DATE) AS reply_date",
        "model_version",
        "CASE WHEN reply IS NULL THEN 'failed' WHEN answer IS NULL THEN 'bad_json' ELSE 'parsed' END"
        " AS result",
    )


def count_daily_results(
    results: DataFrame, previous_counts: DataFrame | None = None
) -> DataFrame:
    """Count the results of `classify_calls` by date and model version, adding any `previous_counts`."""
    indicator_exprs = (
        f"CAST(result = '{name}' AS BIGINT) AS {name}" for name in CALL_RESULTS
    )
    counts = results.selectExpr(
        "reply_date", "model_version", "1L AS calls", *indicator_exprs
    )
    if previous_counts is not None:
        counts = counts.unionByName(previous_counts)
    totals = (F.sum(name).alias(name) for name in ("calls", *CALL_RESULTS))
    return counts.groupBy("reply_date", "model_version").agg(*totals)


def _symptom_entries() -> Column:
    return strict_json.object_entries(col("answer.symptoms"))


def _scalar_feature_array() -> Column:
    """Build a feature array from the truthy scalar fields. A non-null risk score is kept even if it is 0."""
    field_structs = ", ".join(
        f"struct('{feature_type}' AS type, '{name}' AS name, answer.{key} AS value,"
        f" {repr(unit) if unit else 'string(NULL)'} AS unit, {keeps_zero} AS keeps_zero)"
        for key, feature_type, name, unit, keeps_zero in SCALAR_FIELDS
    )

    def is_usable(field: Column) -> Column:
        value = field["value"]
        return value.isNotNull() & (field["keeps_zero"] | strict_json.is_truthy(value))

    return transform(
        F.filter(expr(f"array({field_structs})"), is_usable),
        lambda field: _feature_struct(
            field["type"], field["name"], field["value"], field["unit"]
        ),
    )


def _symptom_feature_array() -> Column:
    feature_type = lit(SYMPTOM_TYPE)
    unit = lit(SYMPTOM_UNIT)
    return transform(
        _symptom_entries(),
        lambda entry: _feature_struct(
            feature_type, symptom_name(entry["key"]), entry["value"], unit
        ),
    )


def _feature_struct(
    feature_type: Column, name: Column, tagged_value: Column, unit: Column
) -> Column:
    return struct(
        feature_type.alias("feature_type"),
        name.alias("feature_name"),
        coalesce(strict_json.as_text(tagged_value), lit(NO_SEVERITY)).alias(
            "feature_value"
        ),
        unit.alias("unit"),
    )
