"""Groups of drug names that the site treats as equivalent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.text import lower_unicode
from pricebook.operators.answers import materialize
from pricebook.operators.catalog import latest_combo_answers
from pricebook.operators.components import components


def equivalent_names(combo_responses: DataFrame) -> DataFrame:
    """(requested name, equivalent name), lower-cased, from the latest answer of each combo request.

    Every request also names itself, so a drug without equivalents is kept. Answers
    without a coupon or without a readable list of equivalents name nobody.
    """
    latest = latest_combo_answers(combo_responses, ["has_coupon", "equivalents_ok", "equivalent_names"])
    latest = latest.where("has_coupon and equivalents_ok and drug_name is not null")
    names = F.array_union(F.array("drug_name"), "equivalent_names")
    return latest.select(
        lower_unicode(F.col("drug_name")).alias("asked"), F.explode(names).alias("name")
    ).select("asked", lower_unicode(F.col("name")).alias("name")).distinct()


def group_equivalents(names: DataFrame) -> DataFrame:
    """One row per name of ``names`` (asked, name): its group, the group's size and whether it was asked for.

    Names are linked over any number of steps. ``group_name`` is the first name of the
    group in code-point order.
    """
    names = materialize(names, "equivalent-names")
    roots = components(names.toDF("a", "b"))
    members = names.groupBy("name").agg(F.bool_or(F.col("asked") == F.col("name")).alias("requested"))
    members = members.join(roots.withColumnRenamed("node", "name"), "name", "left").select(
        "name", F.coalesce("root", "name").alias("group_name"), "requested"
    )
    sizes = members.groupBy("group_name").agg(F.count("*").alias("group_size"))
    return members.join(sizes, "group_name").select("name", "group_name", "group_size", "requested")
