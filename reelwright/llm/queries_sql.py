"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from reelwright.llm.quality_rules import STOP_WORDS

EXACT_DUPLICATE_GROUPS = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       row_number() OVER ranked = 1 AS kept,
       sha256(text) AS text_sha256
FROM bare
WINDOW ranked AS (PARTITION BY text ORDER BY code_points DESC, doc_id NULLS LAST)
"""

RULE_VERDICTS = rf"""
WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated AS (
    SELECT row_no, count(DISTINCT place + step) AS words FROM (
        SELECT row_no, place
        FROM (
            SELECT row_no, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
            FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
            WINDOW text AS (PARTITION BY row_no ORDER BY place)
        )
        QUALIFY count(phrase) OVER (PARTITION BY row_no, phrase) > 1
    ), range(3) steps(step) GROUP BY row_no
), judged AS (
    SELECT doc_id, len(p.words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(r.words, 0) AS n_repeat_words,
           len([1 FOR w IN p.words IF trim(lower(w), '.,;:!?"''()') IN {STOP_WORDS}]) AS stop_words,
           len([1 FOR l IN lines IF regexp_matches(l, '^[\x20\x09-\x0D]*[-*•‣◦▪]')]) AS bullets,
           len([1 FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS ellipses,
           concat_ws(',',
               if(n_words < 50, 'too_short', NULL),
               if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
               if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
               if(10 * n_symbols > n_words, 'symbols', NULL),
               if(10 * len(regexp_extract_all(body, '\p{{Lu}}')) > 3 * word_chars, 'shouting', NULL),
               if(5 * len([1 FOR w IN p.words IF regexp_matches(w, '\pL')]) < 4 * n_words, 'few_letters', NULL),
               if(20 * stop_words < n_words, 'few_stop_words', NULL),
               if(10 * n_dup_lines > 3 * len(lines), 'repeated_lines', NULL),
               if(10 * bullets > 9 * len(lines), 'bullet_lines', NULL),
               if(10 * ellipses > 3 * len(lines), 'ellipsis_lines', NULL)) AS failed_rules
    FROM parts p LEFT JOIN repeated r USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
"""
