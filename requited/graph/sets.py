"""Collections of sets, such as each target's likers, stored as one row per member so that no set is ever collected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requited.operators.ordering import sort_with_sequence_id, with_row_number
from requited.sources.scratch import WorkingTable, materialize


class IndexedSets:
    """Sets of at least ``min_size`` members, built from (owner, member) rows with both mapped to integer indices.

    ``owners`` has ``owner``, ``owner_id`` and ``size``, indexed in id order. ``entries`` has ``member``, ``owner``,
    ``size``, ``holders`` (the number of sets with that member) and a ``fingerprint`` of the member's id. Members are
    indexed in ascending order of frequency.
    """

    def __init__(self, memberships: DataFrame, min_size: int):
        table = WorkingTable(memberships.toDF("owner_id", "member_id"), "memberships")
        sizes = (
            table.rows.groupBy("owner_id")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") >= min_size)
        )
        self.owners = sort_with_sequence_id(sizes, ["owner_id"]).selectExpr(
            "_serial AS owner", "owner_id", "size"
        )
        table.update(table.rows.join(self.owners, "owner_id").drop("owner_id"))
        frequencies = table.rows.groupBy("member_id").agg(F.count("*").alias("holders"))
        members = sort_with_sequence_id(
            frequencies, ["holders", "member_id"]
        ).withColumnRenamed("_serial", "member")
        fingerprint = F.xxhash64("member_id").alias("fingerprint")
        table.update(
            table.rows.join(members, "member_id").select(
                "member", "owner", "size", "holders", fingerprint
            )
        )
        self.entries = table.rows


class DistinctSets:
    """Sets deduplicated by a 128-bit fingerprint. Identical sets are represented by their smallest owner (``kind``).

    ``of_owner`` has ``owner``, ``kind`` and ``size``. ``entries`` has only the entries of the representatives.
    """

    def __init__(self, entries: DataFrame):
        fingerprint = [
            F.bit_xor(F.xxhash64(F.lit(seed), "member")).alias(f"hash_{seed}")
            for seed in (1, 2)
        ]
        signatures = materialize(
            entries.groupBy("owner").agg(F.count("*").alias("size"), *fingerprint),
            "signatures",
        )
        signature_columns = signatures.drop("owner").columns
        distinct_sets = materialize(
            signatures.groupBy(*signature_columns).agg(F.min("owner").alias("kind")),
            "kinds",
        )
        self.of_owner = materialize(
            signatures.join(distinct_sets, signature_columns).select(
                "owner", "kind", "size"
            ),
            "kind-of",
        )
        representatives = distinct_sets.select(F.col("kind").alias("owner"), "size")
        self.entries = entries.drop("size").join(representatives, "owner")


def with_suffix_size(entries: DataFrame) -> DataFrame:
    """Return ``member``, ``owner``, ``size`` and the suffix size ``rest``.

    The suffix is this member and all later ones, with the set ordered from rarest to most frequent member.
    """
    ranked = with_row_number(entries, ["member"], "position", within=["owner"])
    return ranked.select(
        "member", "owner", "size", (F.col("size") - F.col("position") + 1).alias("rest")
    )


def to_bitmap_words(entries: DataFrame) -> DataFrame:
    """Materialize the sets as bitmap rows (``owner``, ``word``, ``bits``), each for 64 consecutive member indices."""
    by_word = entries.groupBy("owner", F.expr("member DIV 64").alias("word"))
    return materialize(
        by_word.agg(F.expr("bit_or(shiftleft(1L, int(member % 64)))").alias("bits")),
        "bit-words",
    )


def count_shared(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Count the shared members of each pair (``one``, ``one_size``, ``other``, ``other_size``), dropping disjoint ones.

    Each bitmap word of the smaller set is looked up in the larger set.
    """
    sides = [
        F.struct(F.col(f"{side}_size").alias("size"), F.col(side).alias("owner"))
        for side in ("one", "other")
    ]
    probes = pairs.withColumns(
        {"smaller": F.least(*sides)["owner"], "larger": F.greatest(*sides)["owner"]}
    )
    shared_bits = F.col("smaller_bits").bitwiseAND(F.col("larger_bits"))
    return (
        probes.join(words.toDF("smaller", "word", "smaller_bits"), "smaller")
        .join(words.toDF("larger", "word", "larger_bits"), ["larger", "word"])
        .filter(shared_bits != 0)
        .groupBy(*pairs.columns)
        .agg(F.sum(F.bit_count(shared_bits)).alias("shared"))
    )
