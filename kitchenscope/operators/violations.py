"""Reports on violation codes and the critical keyword flag, built from cleaned rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenscope.errors import InputError
from kitchenscope.functions.text import (
    CRITICAL_KEYWORDS,
    contains_any_keyword,
    parse_critical_flag,
)
from kitchenscope.operators.ordered import (
    first_following,
    add_inspection_measures,
    top_n_per_group,
)
from kitchenscope.operators.skew import salted_join
from kitchenscope.schemas import INSPECTION_KEY
from kitchenscope.sources.files import create_small_dataframe
from kitchenscope.sources.scratch import materialize


def keyword_contributions(
    cleaned_df: DataFrame, keywords: Sequence[str] = CRITICAL_KEYWORDS
) -> DataFrame:
    """Count each keyword's total, exclusive and officially critical matches."""
    if not keywords:
        raise InputError("the keyword report needs at least one keyword")
    keywords = list(dict.fromkeys(keywords))
    description = F.col("violation_description")
    matches = F.array(
        *[contains_any_keyword(description, [keyword]) for keyword in keywords]
    ).alias("matches")
    grouped = cleaned_df.select("camis", "critical_flag", matches).groupBy(
        "camis", "matches"
    )
    match_counts_df = grouped.agg(
        F.count("*").alias("rows"),
        F.count_if(parse_critical_flag(F.col("critical_flag"))).alias("official"),
    )
    matched_keywords = F.filter(F.lit(keywords), lambda _, i: F.col("matches")[i])
    exploded_df = match_counts_df.withColumn("found", matched_keywords).withColumn(
        "keyword", F.explode_outer("found")
    )
    keyword_counts_df = exploded_df.groupBy("keyword").agg(
        F.sum("rows").alias("matching_rows"),
        F.sum(F.when(F.size("found") == 1, F.col("rows"))).alias("sole_rows"),
        F.sum("official").alias("official_rows"),
        F.count_distinct("camis").alias("establishments"),
    )
    keywords_df = create_small_dataframe(
        cleaned_df.sparkSession, zip(keywords), "keyword string"
    )
    return keywords_df.join(keyword_counts_df, "keyword", "left").fillna(0)


def flag_agreement(cleaned_df: DataFrame) -> DataFrame:
    """Cross-tabulate the keyword flag against the official label for each violation code."""
    official_flag = parse_critical_flag(F.col("critical_flag"))
    keyword_flag = F.col("is_critical_description")
    return cleaned_df.groupBy("violation_code").agg(
        F.count_if(official_flag & keyword_flag).alias("both_critical"),
        F.count_if(official_flag & ~keyword_flag).alias("official_only"),
        F.count_if(~official_flag & keyword_flag).alias("keyword_only"),
        F.count_if(~official_flag & ~keyword_flag).alias("neither"),
        F.count_if(official_flag.isNull()).alias("unlabelled"),
        F.avg((official_flag == keyword_flag).cast("double")).alias("agreement"),
    )


def top_violations(cleaned_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` most frequent codes per ZIP, with their share of the ZIP's coded rows."""
    counts_df = materialize(
        cleaned_df.dropna(subset=["zipcode", "violation_code"])
        .groupBy("zipcode", "violation_code")
        .agg(
            F.count("*").alias("violations"),
            F.count_if("is_critical_description").alias("critical_violations"),
        )
    )
    totals_df = counts_df.groupBy("zipcode").agg(F.sum("violations").alias("total"))
    top_df = top_n_per_group(
        counts_df, ["zipcode"], [F.desc("violations"), F.col("violation_code")], n
    )
    share = (F.col("violations") / F.col("total")).alias("share")
    return top_df.join(totals_df, "zipcode").select(
        "zipcode", "position", *counts_df.columns[1:], share
    )


def violation_persistence(cleaned_df: DataFrame) -> DataFrame:
    """Count citations per code, those with a next inspection, and those repeated in it."""
    keys = list(INSPECTION_KEY)
    violations_df = materialize(
        cleaned_df.select(*keys, "violation_code").distinct()
    ).dropna(subset=keys)
    inspections_df = materialize(violations_df.select(*keys).distinct())
    inspections_df = add_inspection_measures(
        inspections_df, next_date=first_following(F.col("inspection_date"))
    )
    citations_df = violations_df.dropna(subset=["violation_code"])
    next_citations_df = citations_df.withColumnRenamed("inspection_date", "next_date")
    joined_df = salted_join(citations_df, inspections_df, keys).join(
        next_citations_df.withColumn("again", F.lit(True)),
        ["camis", "next_date", "violation_code"],
        "left",
    )
    counts_df = joined_df.groupBy("violation_code").agg(
        F.count("*").alias("cited"),
        F.count("next_date").alias("followed"),
        F.count("again").alias("repeated"),
    )
    return counts_df.withColumn("repeat_share", F.try_divide("repeated", "followed"))
