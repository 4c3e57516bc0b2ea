"""Audit replicas of WARC archives with Merkle trees over their records and offset ranges."""

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from marquee.llm.warc import record_index
from marquee.runtime.workspace import (
    materialize,
    materialize_measured,
    run_concurrently,
)


def _place() -> WindowSpec:
    return Window.partitionBy("archive", "offset")


def _hash_parent_nodes(children: DataFrame, level: int, width: int) -> DataFrame:
    """Compute each parent's hash from its children's node IDs and hashes in order, prefixed with the level."""
    sorted_children = F.sort_array(F.collect_list(F.struct("node", "hash")))
    serialized = F.array_join(
        F.transform(
            sorted_children, lambda child: F.concat_ws(":", child.node, child.hash)
        ),
        ",",
    )
    grouped = children.groupBy(
        "replica", "archive", F.expr(f"node div {width}").alias("parent")
    )
    parents = grouped.agg(
        F.sha2(F.concat(F.lit(f"level {level} "), serialized), 256).alias("hash")
    )
    return parents.withColumnRenamed("parent", "node")


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per replica and archive.

    ``levels`` holds DataFrames of (``replica``, ``archive``, ``node``, ``hash``) from the records up to the roots. A
    record's node ID is its offset, and a parent's ID is its child's ID divided by that level's entry in ``widths``.
    Nodes cover fixed offset ranges, so the trees of all replicas stay aligned regardless of corruption.
    """

    replicas: Sequence[str]
    levels: Sequence[DataFrame]
    widths: Sequence[int]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        replicas: Mapping[str, str],
        range_bytes: int = 1 << 16,
        fanout: int = 32,
    ) -> "MerkleForest":
        """Build the trees for each replica's folder. Records starting in one ``range_bytes`` block share a parent."""
        if not replicas or range_bytes < 1 or fanout < 2:
            raise ValueError(
                "a forest needs a replica, ranges of a byte or more, and a fanout of 2 or more"
            )
        indexes = run_concurrently(
            spark,
            *[
                functools.partial(record_index, spark, path)
                for path in replicas.values()
            ],
        )
        replica_dfs = [
            index.withColumn("replica", F.lit(name))
            for name, index in zip(replicas, indexes)
        ]
        records, metrics = materialize_measured(
            functools.reduce(DataFrame.union, replica_dfs), highest=F.max("offset")
        )
        levels = [
            records.selectExpr(
                "*", "offset AS node", "concat(length, ' ', hex(digest)) AS hash"
            )
        ]
        widths, max_node_id = [], metrics["highest"] or 0
        while max_node_id or not widths:
            widths.append(fanout if widths else range_bytes)
            levels.append(
                materialize(_hash_parent_nodes(levels[-1], len(widths), widths[-1]))
            )
            max_node_id //= widths[-1]
        return cls(list(replicas), levels, widths)

    def roots(self) -> DataFrame:
        """Return the ``root`` hash of each ``replica`` and ``archive``."""
        return self.levels[-1].selectExpr("replica", "archive", "hash AS root")

    def _disputed(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes that are missing from a replica or whose hashes differ between replicas."""
        hash_counts = nodes.groupBy("archive", "node", "hash").count()
        return hash_counts.filter(F.col("count") < len(self.replicas)).selectExpr(
            "archive", "node AS parent"
        )

    def suspects(self) -> DataFrame:
        """Traverse the trees from the roots, descending only into mismatched nodes, and return the records reached."""
        frontier = self.levels[-1]
        for children, width in zip(reversed(self.levels[:-1]), reversed(self.widths)):
            with_parent = children.withColumn("parent", F.expr(f"node div {width}"))
            frontier = with_parent.join(
                self._disputed(frontier), ["archive", "parent"], "left_semi"
            ).drop("parent")
        return frontier

    def _ballots(self, records: DataFrame) -> DataFrame:
        """Return each replica's version at every mismatched offset, with ``prevails`` marking the vote's winner."""
        offsets = records.select("archive", "offset").distinct()
        replica_offsets = offsets.withColumn(
            "replica", F.explode(F.array(*map(F.lit, self.replicas)))
        )
        versions = replica_offsets.join(
            records, ["archive", "offset", "replica"], "left"
        )
        agreement_count = F.count("*").over(
            Window.partitionBy("archive", "offset", "hash")
        )
        conflicts = versions.withColumn("agreeing", agreement_count).filter(
            F.col("agreeing") < len(self.replicas)
        )
        votes = F.expr(
            "CASE WHEN hash IS NULL THEN agreeing - 0.5 WHEN intact THEN agreeing ELSE 0 END"
        )
        is_leading = (F.col("votes") == F.max("votes").over(_place())) & (
            F.col("votes") > 0
        )
        is_winner = F.col("leading") & (
            F.count_if("leading").over(_place()) == F.col("agreeing")
        )
        return (
            conflicts.withColumn("votes", votes)
            .withColumn("leading", is_leading)
            .withColumn("prevails", is_winner)
        )

    def findings(self) -> DataFrame:
        """Report the ``archive``, ``offset`` and ``replica`` of each inconsistency between replicas.

        At each offset, the intact version held by the most replicas wins; a record beats an equal number of gaps.
        Every other replica gets a row with the ``length`` and ``target_uri`` of the top-voted record, a replica
        to ``repair_from``, and the ``finding``. In a tie, every replica gets a row with a null ``repair_from``.

        - 'corrupt': the replica's record fails its own length or digest check.
        - 'extra': the replica has a record where most replicas have none.
        - 'moved': like 'extra', but the others have that record elsewhere; or the replica has their record elsewhere.
        - 'missing': the replica lacks their record entirely and has no record of its own at that offset.
        - 'altered': the replica has a different intact record.

        Identical replicas produce no rows, even if they are identically corrupted. If an archive is absent or
        empty in a replica, each of its records is reported as missing.
        """
        records = materialize(self.suspects())
        replicas_by_digest = records.groupBy("archive", "digest").agg(
            F.collect_set("replica").alias("holders")
        )
        best_record = F.expr(
            "max(IF(hash IS NULL, NULL, struct(votes, length, target_uri, holders, prevails)))"
        )
        repair_source = F.expr("min(IF(prevails, replica, NULL))")
        vote_results = self._ballots(
            records.join(replicas_by_digest, ["archive", "digest"])
        ).withColumns(
            {
                "best": best_record.over(_place()),
                "repair_from": repair_source.over(_place()),
            }
        )
        finding_sql = f"""
            CASE WHEN NOT intact THEN 'corrupt'
                 WHEN IF(best.prevails, array_contains(best.holders, replica), size(holders) = {len(self.replicas)})
                 THEN 'moved'
                 WHEN hash IS NULL OR (best.prevails AND array_contains(holders, repair_from)) THEN 'missing'
                 WHEN repair_from IS NOT NULL AND NOT best.prevails THEN 'extra'
                 ELSE 'altered' END AS finding"""
        return vote_results.filter("NOT prevails").selectExpr(
            "archive",
            "offset",
            "replica",
            finding_sql,
            "best.length",
            "best.target_uri",
            "repair_from",
        )
