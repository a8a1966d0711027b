"""Upsert deliveries of new and corrected documents into a stored corpus and keep its scores up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackterm.operators.corpus.association import distinct_doc_ids
from trackterm.operators.corpus.running_counts import (
    COUNTS_SCHEMA,
    SCORES_SCHEMA,
    add_up,
    corpus_counts,
    negate_counts,
    scores_from_counts,
)
from trackterm.operators.joins import Lookup, lookup_join
from trackterm.sources import schemas
from trackterm.sources.corpus_files import (
    explode_postings,
    parse_assignments,
    vector_documents,
)
from trackterm.sources.store import TableStore
from trackterm.workspace import scratch_scope

_SCHEMAS = {
    "assignments": schemas.ASSIGNMENTS_SCHEMA,
    "postings": schemas.POSTINGS_SCHEMA,
    "replaced_assignments": "doc_id string",
    "replaced_postings": "doc_id string",
    "counts": COUNTS_SCHEMA,
    "scores": SCORES_SCHEMA,
}


class StoredCorpus:
    """Assignments, postings and set-based scores, stored under ``path`` and updated atomically.

    Each delivery is appended along with its document ids, which act as tombstones for those documents' older rows. Only
    the scores are rewritten every time, because one document changes the size of its categories and thus all their scores.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path, _SCHEMAS)

    def assignments(self) -> DataFrame:
        return self._current("assignments")

    def postings(self) -> DataFrame:
        return self._current("postings")

    def scores(self) -> DataFrame:
        return self._store.read("scores")

    def seed(self, doc_categories: DataFrame, doc_terms: DataFrame) -> None:
        """Initialize the store from an existing corpus. Does nothing if the store is already initialized."""
        if self._store.version >= 0:
            return
        with self._store.transaction():
            self._store.replace("assignments", doc_categories)
            self._store.replace("postings", doc_terms)
            self._store.replace(
                "counts", corpus_counts(self.assignments(), self.postings())
            )
            self._store.replace(
                "scores", scores_from_counts(self._store.read("counts"))
            )

    def apply(self, assignment_lines: DataFrame, vector_lines: DataFrame) -> None:
        """Upsert a delivery by document id. This operation is idempotent.

        Incoming assignments replace all stored assignments for their document. A vector line, even one without entries,
        replaces all stored postings for its document. Only the affected documents are joined and counted, before and
        after the upsert, and the delta is added to the stored counts.
        """
        incoming_assignments = parse_assignments(assignment_lines)
        incoming_postings = explode_postings(vector_lines)
        store = self._store
        with scratch_scope(store.spark), store.transaction():
            assignment_doc_ids = Lookup(
                distinct_doc_ids(incoming_assignments), ["doc_id"]
            )
            vector_doc_ids = Lookup(vector_documents(vector_lines), ["doc_id"])
            affected_doc_ids = Lookup(
                assignment_doc_ids.table.union(vector_doc_ids.table).distinct(),
                ["doc_id"],
            )

            old_counts = self._counts_of(affected_doc_ids)
            self._replace_documents(
                "assignments", assignment_doc_ids, incoming_assignments
            )
            self._replace_documents("postings", vector_doc_ids, incoming_postings)
            store.accumulate(
                "counts",
                add_up(
                    self._counts_of(affected_doc_ids).unionByName(
                        negate_counts(old_counts)
                    )
                ),
                add_up,
            )
            store.replace("scores", scores_from_counts(add_up(store.read("counts"))))

    def _current(self, table: str) -> DataFrame:
        if self._store.is_empty(f"replaced_{table}"):
            return self._store.read(table)
        tombstones = self._store.read(f"replaced_{table}", with_version=True)
        latest_versions = tombstones.groupBy("doc_id").agg(
            F.max("version").alias("newest")
        )
        rows = lookup_join(
            self._store.read(table, with_version=True),
            latest_versions,
            ["doc_id"],
            "left",
        )
        return rows.filter(
            F.col("newest").isNull() | (F.col("version") >= F.col("newest"))
        ).drop("version", "newest")

    def _replace_documents(
        self, table: str, doc_ids: Lookup, new_rows: DataFrame
    ) -> None:
        if self._store.is_due_for_rewrite(table):
            self._store.replace(
                table,
                doc_ids.join(self._current(table), "left_anti").unionByName(new_rows),
            )
            self._store.replace(f"replaced_{table}", doc_ids.table.limit(0))
        else:
            self._store.append(table, new_rows)
            self._store.append(f"replaced_{table}", doc_ids.table)

    def _counts_of(self, doc_ids: Lookup) -> DataFrame:
        return corpus_counts(
            doc_ids.join(self.assignments(), "left_semi"),
            doc_ids.join(self.postings(), "left_semi"),
        )
