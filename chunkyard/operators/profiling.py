"""Data profiling: column statistics, type inference and distribution checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    expr,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from chunkyard.functions.constants import array_literal, create_literal_df
from chunkyard.functions.rows import column, columns
from chunkyard.functions.text_types import CHECKED_TYPES, narrowest_type
from chunkyard.operators.splitting import CHUNK_COLUMN, SplitPlan
from chunkyard.operators.synthetic import AGES, SALARIES

SALARY_BIN_WIDTH = 10_000


def summarize_columns(
    df: DataFrame, aggregates: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute each column's aggregates in a single pass and return one row per ``column_name``."""
    summaries = [
        struct(lit(name).alias("column_name"), *exprs)
        for name, exprs in aggregates.items()
    ]
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def column_profile(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Profile each string column: nulls, distinct values, padding, lengths and most frequent value.

    Value counts are partially aggregated before the shuffle, and all statistics derive from them.
    """
    value, count = col("value"), col("count")
    unpivoted_df = df.unpivot([], columns(column_names), "column_name", "value")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("negated"), value))
    )
    profiles_df = (
        unpivoted_df.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.sum(when(value.startswith(" ") | value.endswith(" "), count)).alias(
                "padded_count"
            ),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            most_frequent.alias("top"),
        )
    )
    column_records = [{"column_name": name} for name in column_names]
    all_columns_df = create_literal_df(
        df.sparkSession, column_records, "column_name: string"
    )
    count_cols = ("null_count", "distinct_count", "padded_count")
    return all_columns_df.join(profiles_df, "column_name", "left").select(
        "column_name",
        *[zeroifnull(name).alias(name) for name in count_cols],
        "min_length",
        "max_length",
        col("top.value").alias("top_value"),
        zeroifnull(-col("top.negated")).alias("top_count"),
    )


def infer_types(
    df: DataFrame, column_names: Sequence[str], min_percent: int = 95
) -> DataFrame:
    """Count the values that parse as each candidate type and infer each string column's type.

    The inferred type is the first to match at least ``min_percent`` of the non-null values,
    falling back to ``string``.
    """

    def build_type_counts(name: str, type_col: str) -> list[Column]:
        return [
            F.count(column(name)).alias("filled_count"),
            expr(f"count_if({type_col} = 'bigint')").alias("bigint_count"),
            expr(f"count_if({type_col} IN ('bigint', 'double'))").alias("double_count"),
            expr(f"count_if({type_col} = 'timestamp')").alias("timestamp_count"),
        ]

    type_cols = {
        f"_kind{index}": narrowest_type(column(name))
        for index, name in enumerate(column_names)
    }
    aggregates = {
        name: build_type_counts(name, type_col)
        for name, type_col in zip(column_names, type_cols)
    }
    non_null_count = col("filled_count")
    candidates = [
        when(
            (non_null_count > 0)
            & (col(f"{t}_count") * 100 >= non_null_count * min_percent),
            t,
        )
        for t in CHECKED_TYPES
    ]
    type_counts_df = summarize_columns(df.withColumns(type_cols), aggregates)
    return type_counts_df.withColumn(
        "inferred_type", coalesce(*candidates, lit("string"))
    )


def chunk_drift(
    chunked_df: DataFrame, plan: SplitPlan, column_names: Sequence[str]
) -> DataFrame:
    """Measure the distribution drift of each string column in each chunk of a lossless split.

    ``drift`` is the total variation distance: the fraction of the chunk's rows that would have to
    change to match the full table's distribution. ``surplus_value`` is the chunk's most
    overrepresented value.
    """
    unpivoted_df = chunked_df.unpivot(
        [CHUNK_COLUMN], columns(column_names), "column_name", "value"
    )
    counts_df = unpivoted_df.groupBy(CHUNK_COLUMN, "column_name", "value").count()
    chunk_size = element_at(array_literal(plan.sizes, "double"), col(CHUNK_COLUMN))
    global_count = F.sum("count").over(Window.partitionBy("column_name", "value"))
    # Keep the difference in proportions scaled by both row counts so that ties compare exactly.
    scaled_diff = col("surplus")
    total_rows = float(plan.total)
    diffs_df = counts_df.withColumn(
        "surplus", col("count") * total_rows - global_count * chunk_size
    )
    return diffs_df.groupBy(CHUNK_COLUMN, "column_name").agg(
        (F.sum(greatest(scaled_diff, lit(0.0))) / chunk_size / total_rows).alias(
            "drift"
        ),
        min_by("value", when(scaled_diff > 0, struct(-scaled_diff, "value"))).alias(
            "surplus_value"
        ),
    )


def check_user_distribution(users_df: DataFrame) -> DataFrame:
    """Test ``name``, ``age`` and ``salary`` against the uniform distributions of synthetic users.

    The classes are the observed names, the valid ages, and the valid salaries in bins of 10,000.
    ``chi_square`` includes empty classes, and is null if there are no valid values.
    """
    age = col("age")
    salary = col("salary").cast("double")
    num_salary_bins = (SALARIES[1] - SALARIES[0]) // SALARY_BIN_WIDTH
    salary_bin = floor((salary - SALARIES[0]) / SALARY_BIN_WIDTH)
    class_specs = {
        "name": (col("name"), None),
        "age": (when(age.between(*AGES), age), AGES[1] - AGES[0] + 1),
        "salary": (
            when(
                salary.between(*SALARIES), least(salary_bin, lit(num_salary_bins - 1))
            ),
            num_salary_bins,
        ),
    }
    return chi_square_uniformity(users_df, class_specs)


def chi_square_uniformity(
    df: DataFrame, class_specs: Mapping[str, tuple[Column, int | None]]
) -> DataFrame:
    """Run a chi-square test of uniformity on several columns in a single pass.

    ``class_specs`` maps each column name to a class label expression (null for values outside all
    classes) and the number of classes (``None`` to use the number observed).
    """
    label_structs = [
        struct(
            lit(name).alias("attribute"),
            column(name).isNull().alias("is_null"),
            label.cast("string").alias("label"),
        )
        for name, (label, _) in class_specs.items()
    ]
    count = col("count")
    is_valid = col("label").isNotNull()
    stats_df = (
        df.select(inline(array(*label_structs)))
        .groupBy("attribute", "is_null", "label")
        .count()
        .groupBy("attribute")
        .agg(
            F.sum(when(col("is_null"), count)).alias("null_count"),
            F.sum(when(is_valid, count)).alias("valid_count"),
            F.sum(when(~is_valid & ~col("is_null"), count)).alias("outside_count"),
            F.count("label").alias("seen_classes"),
            F.sum(when(is_valid, count.cast("decimal(18,0)") * count)).alias("squares"),
        )
    )
    attribute_records = [
        {"attribute": name, "classes": num_classes}
        for name, (_, num_classes) in class_specs.items()
    ]
    attributes_df = create_literal_df(
        df.sparkSession, attribute_records, "attribute: string, classes: bigint"
    )

    # With E = n / k, the sum of (count - E)^2 / E over k classes is (k * sum of squares - n^2) / n.
    class_count = coalesce("classes", "seen_classes", lit(0))
    valid_count = col("valid_count")
    numerator = (
        class_count * col("squares") - valid_count.cast("decimal(18,0)") * valid_count
    )
    return attributes_df.join(stats_df, "attribute", "left").select(
        "attribute",
        *[
            zeroifnull(n).alias(n)
            for n in ("null_count", "valid_count", "outside_count")
        ],
        class_count.alias("class_count"),
        (numerator.cast("double") / valid_count).alias("chi_square"),
    )
