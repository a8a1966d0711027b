"""Queries that profile the stored corpus: data quality, categories and terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackterm.operators.corpus import (
    categories,
    keyword_sets,
    keywords,
    quality,
    term_pairs,
)
from trackterm.plans.inputs import (
    SET_SCORES_SQL,
    STEMS_SQL,
    assignments,
    load_corpus,
    overlaps_sql,
    postings,
    stems,
)

_CATEGORY_PAIRS_SQL = """labels AS (SELECT DISTINCT doc_id, category FROM story_topics),
sizes AS (SELECT category, count(*) AS docs FROM labels GROUP BY ALL),
pairs AS (
    SELECT category_a, category_b, both_docs, a.docs AS docs_a, b.docs AS docs_b
    FROM (SELECT a.category AS category_a, b.category AS category_b, count(*) AS both_docs
          FROM labels a JOIN labels b USING (doc_id) GROUP BY ALL)
    JOIN sizes a ON a.category = category_a JOIN sizes b ON b.category = category_b)"""

CATEGORY_SIZES_SQL = """
SELECT category, count(*) AS category_docs, count(DISTINCT doc_id) AS distinct_docs,
       count(DISTINCT doc_id) FILTER (doc_id IN (SELECT doc_id FROM story_terms)) AS docs_with_terms
FROM story_topics GROUP BY category"""


def category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assignments, distinct documents and documents with terms for each category."""
    return quality.category_sizes(*load_corpus(spark, data_dir))


TERM_DOCUMENT_FREQUENCY_SQL = """
SELECT term_id, count(DISTINCT doc_id) AS term_docs, count(*) AS postings,
       ln((SELECT count(DISTINCT doc_id) FROM story_terms) / term_docs) AS idf
FROM story_terms GROUP BY term_id"""


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's document frequency and inverse document frequency (IDF)."""
    return quality.term_document_frequency(postings(spark, data_dir))


CORPUS_INTEGRITY_AUDIT_SQL = f"""WITH {STEMS_SQL}
SELECT 'repeated_assignment' AS issue, doc_id, category AS item, count(*) AS row_count
FROM story_topics GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'repeated_posting', doc_id, term_id, count(*) FROM story_terms GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'no_terms', doc_id, NULL, count(*)
FROM story_topics ANTI JOIN story_terms USING (doc_id) GROUP BY doc_id
UNION ALL SELECT 'no_category', doc_id, NULL, count(*)
FROM story_terms ANTI JOIN story_topics USING (doc_id) GROUP BY doc_id
UNION ALL SELECT 'unknown_term', NULL, term_id, count(*)
FROM story_terms ANTI JOIN stems USING (term_id) GROUP BY term_id"""


def corpus_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates and dangling references that would distort association scores."""
    return quality.corpus_integrity_audit(
        *load_corpus(spark, data_dir), stems(spark, data_dir)
    )


JACCARD_REPEAT_EFFECT_SQL = f"""WITH {SET_SCORES_SQL},
{overlaps_sql("story_topics", "story_terms", distinct=False, name="fast")}
SELECT category, count(*) AS pairs, count(*) FILTER (fast.jaccard <> scored.jaccard) AS changed_pairs,
       count(*) FILTER (fast.jaccard NOT BETWEEN 0 AND 1) AS out_of_range,
       max(abs(fast.jaccard - scored.jaccard)) AS max_difference
FROM scored JOIN fast USING (category, term_id) GROUP BY category"""


def jaccard_repeat_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate rows affect each category's Jaccard scores."""
    return quality.jaccard_duplicate_effect(*load_corpus(spark, data_dir))


TOP_STEMS_PER_CATEGORY_SQL = f"""WITH {SET_SCORES_SQL}, {STEMS_SQL}
SELECT category, row_number() OVER (PARTITION BY category ORDER BY jaccard DESC, term_id)::INTEGER AS rank,
       term_id, stem, jaccard
FROM scored LEFT JOIN (SELECT term_id, min(stem) AS stem FROM stems GROUP BY ALL) USING (term_id)
QUALIFY rank <= 20"""


def top_stems_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms per category by Jaccard score."""
    return keywords.top_stems_per_category(
        *load_corpus(spark, data_dir), stems(spark, data_dir)
    )


BEST_CATEGORY_PER_TERM_SQL = f"""WITH {SET_SCORES_SQL}
SELECT term_id, category, jaccard, lead(category) OVER ranking AS second_category,
       lead(jaccard) OVER ranking AS second_jaccard, count(*) OVER (PARTITION BY term_id) AS categories
FROM scored WINDOW ranking AS (PARTITION BY term_id ORDER BY jaccard DESC, category)
QUALIFY row_number() OVER ranking = 1"""


def best_category_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring category and the runner-up for each term."""
    return keywords.best_category_per_term(*load_corpus(spark, data_dir))


CATEGORY_TERM_CHI_SQUARE_SQL = f"""WITH topics AS (FROM story_topics SEMI JOIN story_terms USING (doc_id)),
terms AS (FROM story_terms SEMI JOIN story_topics USING (doc_id)),
{overlaps_sql("topics", "terms", distinct=True)},
tables AS (
    SELECT category, term_id, both_docs, both_docs::DOUBLE AS b, category_docs::DOUBLE AS c, term_docs::DOUBLE AS t,
           (SELECT count(DISTINCT doc_id) FROM topics)::DOUBLE AS n
    FROM scored WHERE both_docs >= 5)
SELECT category, term_id, both_docs, n * b / (c * t) AS lift,
       n * pow(n * b - c * t, 2) / nullif(c * t * (n - c) * (n - t), 0) AS chi_square
FROM tables"""


def category_term_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and the chi-square statistic for category-term pairs."""
    return keywords.category_term_chi_square(*load_corpus(spark, data_dir))


STORY_CATEGORY_SUGGESTIONS_SQL = f"""WITH {SET_SCORES_SQL},
unlabelled AS (SELECT DISTINCT doc_id, term_id FROM story_terms ANTI JOIN story_topics USING (doc_id)),
totals AS (SELECT doc_id, category, sum(jaccard) AS score FROM unlabelled JOIN scored USING (term_id) GROUP BY ALL)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, category)::INTEGER AS rank,
       category, score
FROM totals QUALIFY rank <= 3"""


def story_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three categories for each unlabelled document."""
    return keywords.suggest_document_categories(*load_corpus(spark, data_dir))


CATEGORY_TERM_GROUPS_SQL = f"""WITH RECURSIVE {SET_SCORES_SQL},
links AS MATERIALIZED (SELECT category, term_id FROM scored WHERE both_docs >= 3 AND 20 * both_docs >= 3 * union_docs),
neighbours AS MATERIALIZED (SELECT DISTINCT a.category AS a, b.category AS b FROM links a JOIN links b USING (term_id)),
reach(category, other) AS (
    SELECT a, b FROM neighbours UNION SELECT category, b FROM reach JOIN neighbours ON other = a),
themes AS (SELECT category, min(other) AS theme FROM reach GROUP BY ALL),
members AS (
    SELECT 'category' AS kind, category AS name, theme FROM themes
    UNION SELECT 'term', term_id, theme FROM links JOIN themes USING (category))
SELECT *, count(*) OVER (PARTITION BY theme) AS theme_size FROM members"""


def category_term_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group strongly associated categories and terms into connected components (themes)."""
    return keywords.category_term_groups(*load_corpus(spark, data_dir))


def category_keyword_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to five keywords per category whose combined documents best match the category."""
    return keyword_sets.category_keyword_sets(*load_corpus(spark, data_dir))


CATEGORY_PAIR_JACCARD_SQL = f"""WITH {_CATEGORY_PAIRS_SQL}
SELECT category_a, category_b, both_docs, both_docs / (docs_a + docs_b - both_docs) AS jaccard,
       both_docs / docs_a AS share_of_a, both_docs / docs_b AS share_of_b
FROM pairs WHERE category_a < category_b"""


def category_pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of each pair of co-occurring categories."""
    return categories.category_pair_jaccard(assignments(spark, data_dir))


CATEGORY_HIERARCHY_SQL = f"""WITH RECURSIVE {_CATEGORY_PAIRS_SQL},
parents AS (
    SELECT category_a AS category, first(category_b ORDER BY docs_b, category_b) AS parent FROM pairs
    WHERE docs_b > docs_a AND 10 * both_docs >= 9 * docs_a GROUP BY category_a),
tree AS MATERIALIZED (FROM sizes LEFT JOIN parents USING (category)),
placed(category, root, depth) AS (
    SELECT category, category, 0 FROM tree WHERE parent IS NULL
    UNION ALL SELECT tree.category, root, depth + 1 FROM placed JOIN tree ON tree.parent = placed.category)
FROM tree JOIN placed USING (category)"""


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the parent-child category hierarchy from document overlap."""
    return categories.category_hierarchy(assignments(spark, data_dir))


MISSING_PARENT_LABELS_SQL = f"""
SELECT DISTINCT doc_id, category, parent FROM story_topics JOIN ({CATEGORY_HIERARCHY_SQL}) USING (category)
WHERE parent IS NOT NULL AND (doc_id, parent) NOT IN (SELECT (doc_id, category) FROM story_topics)"""


def missing_parent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents assigned to a category but not to its parent, which likely indicates a missing label."""
    return categories.missing_parent_labels(
        assignments(spark, data_dir), category_hierarchy(spark, data_dir)
    )


CATEGORY_RULES_SQL = """WITH RECURSIVE labels AS MATERIALIZED (SELECT DISTINCT doc_id, category FROM story_topics),
total AS (SELECT count(DISTINCT doc_id) AS n FROM labels),
carried(doc_id, categories) AS (
    SELECT DISTINCT doc_id, []::VARCHAR[] FROM labels
    UNION ALL
    SELECT doc_id, list_append(categories, category) FROM carried JOIN labels USING (doc_id), total
    WHERE len(categories) = 0 OR category > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= greatest(5, n / 1000)),
frequent AS MATERIALIZED (SELECT categories, count(*) AS docs FROM carried GROUP BY ALL),
rules AS (
    SELECT list_filter(categories, lambda category: category <> consequent) AS antecedent, consequent, docs
    FROM (SELECT *, unnest(categories) AS consequent FROM frequent WHERE len(categories) >= 3))
SELECT rules.*, rules.docs / n AS support, rules.docs / rest.docs AS confidence, confidence / (alone.docs / n) AS lift
FROM rules JOIN frequent rest ON rest.categories = antecedent JOIN frequent alone ON alone.categories = [consequent],
     total"""


def category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules, with support, confidence and lift, from frequent itemsets of three or more categories."""
    return categories.category_rules(assignments(spark, data_dir))


TERM_PAIR_JACCARD_SQL = """WITH postings AS (SELECT DISTINCT doc_id, term_id FROM story_terms),
sized AS (SELECT *, count(*) OVER (PARTITION BY term_id) AS docs FROM postings QUALIFY docs >= 5)
SELECT a.term_id AS term_a, b.term_id AS term_b, count(*) AS both_docs,
       both_docs / (a.docs + b.docs - both_docs) AS jaccard
FROM sized a JOIN sized b USING (doc_id) WHERE a.term_id < b.term_id
GROUP BY a.term_id, b.term_id, a.docs, b.docs HAVING both_docs >= 5 AND 5 * both_docs >= a.docs + b.docs - both_docs"""


def term_pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find term pairs with high Jaccard similarity, such as collocations."""
    return term_pairs.term_pair_jaccard(postings(spark, data_dir))
