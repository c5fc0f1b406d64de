"""DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

_NORMALIZED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _word_position_ctes(words_expr: str) -> str:
    """Build the CTEs `docs` (one word list per document) and `placed` (one row per word, with its position)."""
    return f"""docs AS (SELECT doc_id, {words_expr} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)"""


NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS whole
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.whole, c.whole)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10"""

BENCHMARK_OVERLAPS = f"""
WITH {_word_position_ctes(_NORMALIZED_WORDS)},
items AS (SELECT item_id, {_NORMALIZED_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([words[i + 1 : i + size] FOR i IN range(len(words) - size + 1)]) AS run
    FROM items WHERE size > 0
), ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), runs AS (
    SELECT doc_id, place, run[1 : size] AS run FROM ahead, (SELECT DISTINCT size FROM windows)
), hit AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
    FROM runs JOIN windows USING (run)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit_words, count(DISTINCT item) AS hit_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(hit_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hit_words IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

REPEATED_PASSAGES = f"""
WITH {_word_position_ctes(r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')")},
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), later AS (
    SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1
), removed AS (
    SELECT doc_id, unnest(range(place, place + 20)) AS place FROM later
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)"""

BASE_LICENSE_NAMES = f"""
WITH {_word_position_ctes(_NORMALIZED_WORDS)},
ahead AS (
    SELECT doc_id, place,
           string_agg(word || ' ', '') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS phrase
    FROM placed
), names(name, label) AS (
    VALUES ('gnu general public license ', 'gpl'), ('apache license ', 'apache'), ('cc by ', 'cc-by'),
           ('mit license ', 'mit')
), found AS (
    SELECT doc_id, count(*) AS places, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM ahead JOIN names ON starts_with(phrase, name) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM docs LEFT JOIN found USING (doc_id)"""


def chat_digests_sql(turns_table: str) -> str:
    """Build the chat digest query for a table of turns. Markers add 20 characters per turn, and each escape adds 4."""
    return rf"""
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM {turns_table}),
gathered AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS said,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS trained
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256,
       length(said) + (20 - 2) * n_turns + 4 * len(regexp_extract_all(said, '&#|</?s>|\[/?INST\]')) AS formatted_chars
FROM gathered"""


CHAT_DIGESTS = chat_digests_sql("conversations")
