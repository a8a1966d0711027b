"""Category scores over assignment and vector streams, where a document's lines may arrive arbitrarily far apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackterm.functions.nulls import all_not_null
from trackterm.operators.corpus.association import (
    distinct_doc_ids,
    join_categories_terms,
)
from trackterm.operators.corpus.running_counts import (
    COUNTS_SCHEMA,
    add_up,
    count_memberships,
    scores_from_counts,
)
from trackterm.operators.joins import Lookup
from trackterm.sources.corpus_files import explode_postings, parse_assignments
from trackterm.sources.schemas import ASSIGNMENTS_SCHEMA
from trackterm.sources.store import TableStore
from trackterm.streaming.live_table import LiveTable
from trackterm.workspace import materialize, materialize_and_measure


def corpus_stream(assignment_lines: DataFrame, vector_lines: DataFrame) -> DataFrame:
    """Parse and union both streams into ``(doc_id, category, term_id)``. Each row has either a category or a term."""
    postings = explode_postings(vector_lines).drop("weight")
    return parse_assignments(assignment_lines).unionByName(
        postings, allowMissingColumns=True
    )


def _filter_new_records(
    incoming_df: DataFrame, existing_df: DataFrame, key_column: str
) -> DataFrame:
    return incoming_df.filter(all_not_null(key_column)).join(
        existing_df, ["doc_id", key_column], "left_anti"
    )


class LiveAssociation(LiveTable):
    """Set-based association scores between categories and terms, computed from a :func:`corpus_stream`.

    Each batch appends the new assignments and postings, joins only those with the other side, and appends the
    resulting count deltas. Rows are deduplicated within and across batches.
    """

    schemas = {
        "assignments": ASSIGNMENTS_SCHEMA,
        "postings": "doc_id string, term_id string",
        "counts": COUNTS_SCHEMA,
    }

    def apply(self, store: TableStore, batch: DataFrame) -> None:
        incoming_df, id_bounds = materialize_and_measure(
            batch.distinct(), first=F.min("doc_id"), last=F.max("doc_id")
        )
        # Files are sorted by doc_id, so Parquet pages outside the batch's ID range are skipped. The semi joins filter
        # the remaining rows without a shuffle as long as the batch's IDs are small enough to broadcast.
        in_range = F.col("doc_id").between(
            F.lit(id_bounds["first"]), F.lit(id_bounds["last"])
        )
        doc_lookup = Lookup(distinct_doc_ids(incoming_df), ["doc_id"])
        existing_assignments = doc_lookup.join(
            store.read("assignments").filter(in_range), "left_semi"
        )
        existing_postings = materialize(
            doc_lookup.join(store.read("postings").filter(in_range), "left_semi")
        )
        store.append(
            "assignments",
            _filter_new_records(incoming_df, existing_assignments, "category"),
            order_by=["doc_id"],
        )
        store.append(
            "postings",
            _filter_new_records(incoming_df, existing_postings, "term_id"),
            order_by=["doc_id"],
        )

        new_assignments = store.read_latest("assignments")
        new_postings = store.read_latest("postings")
        count_deltas = count_memberships(
            new_assignments,
            new_postings,
            join_categories_terms(new_assignments, existing_postings),
            join_categories_terms(
                existing_assignments.unionByName(new_assignments), new_postings
            ),
        )
        store.accumulate("counts", count_deltas, add_up)

    def result(self) -> DataFrame:
        return scores_from_counts(add_up(self.open_store().read("counts")))
