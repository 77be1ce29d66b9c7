"""DuckDB reference SQL for selected corpus queries. Assumes a ``documents`` view with unique ids."""

EXACT_DUPLICATES = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

# DuckDB has no CRC-32 function, so the ``held_out_flags`` view supplies the holdout split.
# The empty string is the end-of-text token.
WORD_BASELINE_SCORES = r"""
    WITH folded AS (
        SELECT doc_id, held_out,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents JOIN held_out_flags USING (doc_id)),
    tokens AS (
        SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
        FROM folded),
    counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
           sum(log10((coalesce(n, 0) + 0.1) / (train_tokens + 0.1 * (n_distinct + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY doc_id, held_out, train_tokens"""
