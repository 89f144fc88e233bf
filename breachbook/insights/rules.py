"""Association rule mining over the six label columns.

An incident has one value per column, so for a given set of columns at most `one_in` itemsets can
reach the minimum support of 1/`one_in`. This bounds the data collected from the executors,
regardless of table size. Three scans find all frequent itemsets: one for single labels, one for
pairs of frequent labels, and one for larger itemsets in which every pair is frequent.
"""

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import ratio
from breachbook.functions.vocabulary import constant_array, encode_label, decode_label
from breachbook.operators.aggregates import group_count
from breachbook.quality.labels import find_frequent_labels
from breachbook.schema import LABEL_FIELDS
from breachbook.session import materialize

_COLUMNS = sorted(LABEL_FIELDS)

# An itemset is packed into one integer, ten bits per column: a frequent label's code, or 0 if none.
_CODE_BITS = 10
_MAX_LABEL_CODE = 2**_CODE_BITS - 1
_BIT_OFFSETS = {name: _CODE_BITS * index for index, name in enumerate(_COLUMNS)}


def association_rules(
    incidents: DataFrame, one_in: int = 200, min_confidence_pct: int = 50
) -> DataFrame:
    """Mine rules with a support of at least 1/`one_in`, and report their confidence and lift.

    Items are formatted as `<column>=<value>`; null and empty labels are excluded.
    """
    if not 1 <= one_in <= _MAX_LABEL_CODE:
        raise ValueError(
            f"one_in must lie between 1 and {_MAX_LABEL_CODE}, not {one_in}"
        )
    total = incidents.count()
    frequent_labels = find_frequent_labels(incidents, _COLUMNS, one_in)
    labels = {
        name: [label for label in frequent_labels[name] if label] for name in _COLUMNS
    }
    itemsets = _frequent_itemsets(incidents, labels, min_count=-(-total // one_in))

    itemset = F.col("items")
    masks = constant_array([_column_bitmask([name]) for name in _COLUMNS], "bigint")
    item = itemset.bitwiseAND(F.col("mask"))
    rules = itemsets.withColumn("mask", F.explode(masks)).select(
        (itemset - item).alias("antecedent_items"),
        item.alias("consequent_items"),
        "incident_count",
    )
    # Both sides of a rule are frequent itemsets. The empty set has no match, so the joins drop it.
    formatted = itemsets.select("items", _format_itemset(labels), "incident_count")
    for side in ("antecedent", "consequent"):
        lookup = formatted.toDF(f"{side}_items", side, f"{side}_count")
        rules = rules.join(F.broadcast(lookup), f"{side}_items")

    confidence = ratio("incident_count", "antecedent_count")
    is_confident = (
        F.col("incident_count") * 100 >= F.col("antecedent_count") * min_confidence_pct
    )
    return rules.filter(is_confident).select(
        "antecedent",
        "consequent",
        "incident_count",
        confidence.alias("confidence"),
        (confidence / ratio("consequent_count", F.lit(total))).alias("lift"),
    )


def _frequent_itemsets(
    incidents: DataFrame, labels: dict[str, list[str]], min_count: int
) -> DataFrame:
    codes = (
        F.shiftleft(encode_label(name, labels[name]), _BIT_OFFSETS[name])
        for name in _COLUMNS
    )
    encoded = incidents.select(sum(codes).alias("items"))
    singletons = [
        code << _BIT_OFFSETS[name]
        for name in _COLUMNS
        for code in range(1, len(labels[name]) + 1)
    ]
    small_itemsets = _count_subsets(encoded, range(1, 3), singletons, 1, min_count)
    frequent = [row["items"] for row in small_itemsets.collect()]
    large_itemsets = _count_subsets(
        encoded, range(3, len(_COLUMNS) + 1), frequent, 2, min_count
    )
    return small_itemsets.unionByName(large_itemsets)


def _count_subsets(
    encoded: DataFrame,
    sizes: range,
    frequent: list[int],
    subset_size: int,
    min_count: int,
) -> DataFrame:
    """Count itemsets of the given `sizes` whose subsets of `subset_size` are all in `frequent`.

    Each incident's frequent subsets are tracked in a bitmask, with one bit per column combination.
    """
    bits = {
        subset: 1 << index
        for index, subset in enumerate(combinations(_COLUMNS, subset_size))
    }
    bit_exprs = ["0"]
    for subset, bit in bits.items():
        if values := ", ".join(
            f"{items}L" for items in frequent if _itemset_columns(items) == subset
        ):
            bit_exprs.append(
                f"if((items & {_column_bitmask(subset)}L) IN ({values}), {bit}, 0)"
            )

    candidate_masks = [
        {
            "mask": _column_bitmask(columns),
            "needed": sum(map(bits.get, combinations(columns, subset_size))),
        }
        for size in sizes
        for columns in combinations(_COLUMNS, size)
    ]
    candidates = (
        encoded.withColumn("parts", F.expr(" + ".join(bit_exprs)))
        .select(
            "*",
            F.inline(
                constant_array(candidate_masks, "struct<mask: bigint, needed: int>")
            ),
        )
        .filter(F.col("parts").bitwiseAND(F.col("needed")) == F.col("needed"))
        .select(F.col("items").bitwiseAND(F.col("mask")).alias("items"))
    )
    return materialize(
        group_count(candidates, ["items"]).filter(F.col("incident_count") >= min_count)
    )


def _column_bitmask(columns: Iterable[str]) -> int:
    return sum(_MAX_LABEL_CODE << _BIT_OFFSETS[name] for name in columns)


def _itemset_columns(items: int) -> tuple[str, ...]:
    return tuple(name for name in _COLUMNS if items & _column_bitmask([name]))


def _format_itemset(labels: dict[str, list[str]]) -> Column:
    formatted_items = []
    for name in _COLUMNS:
        code = F.shiftright("items", _BIT_OFFSETS[name]).bitwiseAND(_MAX_LABEL_CODE)
        formatted_items.append(
            decode_label(code, [f"{name}={label}" for label in labels[name]])
        )
    return F.concat_ws("; ", *formatted_items)
