"""Validation and scoring of raw JSON requests. Invalid requests get an ``error`` and never fail the job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    struct,
    when,
    xxhash64,
)

from tallywick.functions.columns import as_column
from tallywick.functions.numeric import is_finite
from tallywick.models.artifacts import ServedModel, ThresholdPolicy

# Request limits: the maximum body size in bytes and the exclusive upper bound on feature magnitude.
MAX_BODY_BYTES = 8192
MAGNITUDE_LIMIT = 1e6

# A variant preserves its JSON type, which distinguishes the string "1.0" from the number.
_REQUEST_SCHEMA = (
    "array<struct<schema_version: variant, features: array<double>, _seal: string>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Besides NaN, Infinity and -Infinity, Spark's JSON parser accepts +Infinity, +INF and -INF as numbers.
_NONSTANDARD_NUMBER_PATTERN = r"\+I|-IN"


def validate_requests(
    df: DataFrame,
    body_col: str,
    schema_version: Column | str,
    num_features: Column | int,
) -> DataFrame:
    """Add ``error``, the first validation rule that fails, and the parsed ``features`` of valid requests.

    The rules in order: ``too_large``; ``malformed``, unless the body is one JSON object with a string
    ``schema_version`` and a non-empty list of unquoted numbers; ``not_finite``; ``wrong_version``;
    ``wrong_length``; ``magnitude``.
    """
    body = as_column(body_col)
    too_large = octet_length(body) > MAX_BODY_BYTES
    # Spark's JSON parser ignores trailing content after a complete value. To detect it, wrap the body in an array
    # followed by a sentinel that the parser must reach. The sentinel holds the body's checksum, so it cannot be forged.
    checksum = xxhash64(body).cast("string")
    maybe_nonstandard = body.contains("+I") | body.contains("-IN")
    is_nonstandard = maybe_nonstandard & regexp_replace(
        body, _JSON_STRING_PATTERN, ""
    ).rlike(_NONSTANDARD_NUMBER_PATTERN)
    envelope = when(
        ~too_large & ~is_nonstandard,
        concat(lit("["), body, lit(',{"_seal":"'), checksum, lit('"}]')),
    )
    items_df = df.withColumn(
        "_items", from_json(envelope, _REQUEST_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    version = expr("get(_items, 0).schema_version")
    fully_parsed = expr("array_size(_items) = 2") & (
        expr("get(_items, 1)._seal") == checksum
    )
    features = when(
        fully_parsed & (schema_of_variant(version) == "STRING"),
        expr("get(_items, 0).features"),
    )
    parsed_df = items_df.withColumns(
        {"_version": version.try_cast("string"), "features": features}
    )

    # The parser rejects quoted numbers other than "NaN" and the infinities, so only those need a type check.
    features_type = schema_of_variant(
        from_json(body, "features variant", _STRICT_JSON_OPTIONS)["features"]
    )
    max_magnitude = expr("greatest(abs(array_max(features)), abs(array_min(features)))")
    error = (
        when(too_large, "too_large")
        .when(expr("get(sort_array(features), 0) IS NULL"), "malformed")
        .when(
            ~is_finite(max_magnitude),
            when(features_type == "ARRAY<DOUBLE>", "not_finite").otherwise("malformed"),
        )
        .when(col("_version") != schema_version, "wrong_version")
        .when(array_size("features") != num_features, "wrong_length")
        .when(max_magnitude >= MAGNITUDE_LIMIT, "magnitude")
    )
    validated_df = parsed_df.withColumn("error", error).drop("_items", "_version")
    return validated_df.withColumn("features", when(isnull("error"), col("features")))


def score_requests(
    df: DataFrame, body_col: str, served_model: ServedModel
) -> DataFrame:
    """Add ``accepted``, ``error`` and, for accepted requests, the served model's ``margin``.

    Requests with a non-finite margin are rejected.
    """
    model = served_model.model
    num_features = len(model.weights)
    feature_cols = [f"_x{i}" for i in range(num_features)]
    validated_df = validate_requests(
        df, body_col, served_model.schema_version, num_features
    )
    scored_df = validated_df.withColumns(
        {name: get("features", i) for i, name in enumerate(feature_cols)}
    )
    scored_df = scored_df.withColumn("margin", model.margin(feature_cols)).drop(
        "features", *feature_cols
    )
    is_accepted = is_finite("margin")
    return scored_df.withColumns(
        {
            "accepted": is_accepted,
            "error": when(
                ~is_accepted, coalesce("error", lit("prediction_not_finite"))
            ),
            "margin": when(is_accepted, col("margin")),
        }
    )


def apply_threshold_policies(
    df: DataFrame,
    policies: Sequence[ThresholdPolicy],
    timestamp_col: str = "received_at",
) -> DataFrame:
    """Add the ``label`` and the applied ``threshold_version`` to each row that has a ``probability``.

    Each row uses the latest policy in effect at ``timestamp_col``, falling back to the earliest policy.
    """

    def to_struct(policy: ThresholdPolicy) -> Column:
        threshold = lit(float(policy.threshold))
        version = lit(policy.policy_version)
        return struct(threshold.alias("threshold"), version.alias("version"))

    first_policy, *later_policies = sorted(policies, key=lambda policy: policy.start)
    active_policy = to_struct(first_policy)
    for policy in later_policies:
        in_effect = as_column(timestamp_col) >= lit(policy.start.isoformat()).cast(
            "timestamp_ntz"
        )
        active_policy = when(in_effect, to_struct(policy)).otherwise(active_policy)
    return df.withColumns(
        {
            "label": (col("probability") >= active_policy["threshold"]).cast("int"),
            "threshold_version": when(
                isnotnull("probability"), active_policy["version"]
            ),
        }
    )
