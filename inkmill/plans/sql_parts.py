"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The regex patterns are deliberately redefined here in their simplest form, so the reference queries
validate the optimized patterns in ``functions.text`` without inheriting their bugs.
"""

from __future__ import annotations

IS_NUMBERED_HEADING = "coalesce(regexp_matches(text, '(?i)^chapter [0-9ivxlc]'), false)"
HAS_CHAPTER_PREFIX = "coalesce(regexp_matches(text, '(?i)^chapter '), false)"
CHAPTER_DELIMITER = "'Chapter|CHAPTER [0-9IVXLC]'"
PLAIN_WORD = "nullif(regexp_extract(word, '[a-z'']+'), '')"
HAS_POLARITY = "sentiment IN ('negative', 'positive')"
POLARITY_COUNTS = """
    count(*) FILTER (sentiment = 'negative') AS negative,
    count(*) FILTER (sentiment = 'positive') AS positive"""


def split_words(text: str) -> str:
    """Build a SQL expression that tokenizes text into a list of lowercase words."""
    word_pattern = r"[\p{L}\p{M}\p{N}_]+(?:[''’][\p{L}\p{M}\p{N}_]+)*"
    return f"regexp_extract_all(lower({text}), '{word_pattern}')"


def sentences_of(text: str) -> str:
    """Build a SQL expression that splits text into a list of lowercase sentences.

    Existing newlines are replaced with spaces first, so newlines can act as sentence delimiters.
    """
    normalized = rf"regexp_replace({text}, '[\t\n\x0B\f\r]', ' ', 'g')"
    partly_delimited = rf"""regexp_replace({normalized}, '([!?]["''’”)\]]*) +', '\1' || chr(10), 'g')"""
    full_stop_pattern = r"""'(\.["''’”)\]]*) +(["''‘“(\[_]*\p{Lu})'"""
    delimited = rf"regexp_replace({partly_delimited}, {full_stop_pattern}, '\1' || chr(10) || '\2', 'g')"
    return f"[lower(trim(s, ' ')) FOR s IN string_split({delimited}, chr(10)) IF trim(s, ' ') <> '']"


def numbered(
    array_expr: str, pos_col: str, value_col: str, pos_type: str = "INT"
) -> str:
    """Build two SELECT expressions that explode an array into 1-based positions and values."""
    return f"generate_subscripts({array_expr}, 1)::{pos_type} AS {pos_col}, unnest({array_expr}) AS {value_col}"


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation that is null for fewer than three rows or a constant column."""
    return f"""CASE WHEN count({y}) >= 3 AND min({y}) < max({y})
        AND min({x}) FILTER ({y} IS NOT NULL) < max({x}) FILTER ({y} IS NOT NULL)
        THEN CASE WHEN abs(corr({x}, {y})) < 1e-12 THEN 0
                  WHEN abs(corr({x}, {y})) > 1 - 1e-12 THEN sign(corr({x}, {y}))
                  ELSE corr({x}, {y}) END END"""


def pearson_test_query(stats_table: str) -> str:
    """Build a Pearson correlation test query for a table with columns ``n`` and ``r``.

    The p-value is computed from a series expansion of the Student's t tail probability. The series
    converges slowly for weak correlations, so its complement is summed in that case.
    """

    def incomplete_beta(x: str, a: str, b: str) -> str:
        return f"""list_sum([exp(({a} + k) * ln({x}) + {b} * ln(1 - {x}) + lgamma({a} + {b} + k)
            - lgamma({a} + 1 + k) - lgamma({b})) FOR k IN range(200 + 10 * df)])"""

    def confidence_bound(sign: str) -> str:
        return f"""CASE WHEN n < 4 THEN NULL WHEN abs(r) = 1 THEN r
            ELSE tanh(atanh(r) {sign} 1.959964 / sqrt(n - 3)) END"""

    return f"""
    SELECT * EXCLUDE (df), df,
        CASE WHEN r IS NULL THEN NULL WHEN abs(r) = 1 THEN 0 WHEN r = 0 THEN 1
             WHEN abs(t) < 3 THEN 1 - {incomplete_beta("(r * r)", "0.5", "(df / 2)")}
             ELSE {incomplete_beta("(1 - r * r)", "(df / 2)", "0.5")} END AS p_value,
        {confidence_bound("-")} AS conf_low, {confidence_bound("+")} AS conf_high
    FROM (SELECT *, CASE WHEN n >= 3 THEN n - 2 END AS df,
              r * sqrt(df / nullif(1 - r * r, 0)) AS t FROM {stats_table})"""


def word_share_ctes(group_col: str) -> str:
    """Build ``shares``: each normalized word's ``n`` and ``proportion`` per author or shelf."""
    return f"""{CONTENT},
    counts AS (
        SELECT {group_col}, {PLAIN_WORD} AS word, count(*) AS n
        FROM content JOIN works USING (work_id) WHERE {group_col} IS NOT NULL GROUP BY 1, 2),
    shares AS (SELECT *, n / sum(n) OVER (PARTITION BY {group_col}) AS proportion FROM counts)"""


def boxed(table: str, value_col: str, group_cols: str) -> str:
    """Build CTEs for box-plot statistics.

    ``boxed`` adds group quartiles and a low/high outlier label to each row; ``boxes`` summarizes
    each group.
    """
    return f"""boxed AS (
        SELECT *, CASE WHEN {value_col} < q1 - 1.5 * (q3 - q1) THEN 'low'
                       WHEN {value_col} > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
        FROM {table} JOIN (
            SELECT {group_cols}, quantile_cont({value_col}, 0.25) AS q1, quantile_cont({value_col}, 0.5) AS median,
                quantile_cont({value_col}, 0.75) AS q3
            FROM {table} GROUP BY ALL) USING ({group_cols})),
    boxes AS (
        SELECT {group_cols}, count(*) AS n, q1, median, q3,
            min({value_col}) FILTER (side IS NULL) AS whisker_low,
            max({value_col}) FILTER (side IS NULL) AS whisker_high, count(side) AS outliers
        FROM boxed GROUP BY ALL)"""


def phrase_match_ctes(text: str, scores_table: str) -> str:
    """Build CTEs that match a scored lexicon's ``entries`` against ``lines``.

    The recursive ``taken`` CTE selects the leftmost-longest, non-overlapping matches. Its base case
    is the set of matches that no earlier match overlaps.
    """
    token_pattern = (
        r"[\p{L}\p{M}\p{N}_]+(?:[''’][\p{L}\p{M}\p{N}_]+)*|[^\t-\r\x{85}\p{Z}]"
    )
    return f"""entries AS (
        SELECT regexp_extract_all(lower(word), '{token_pattern}') AS path, sum(score) AS score
        FROM {scores_table} GROUP BY path),
    tokens AS (
        SELECT work_id, ord, token,
            row_number() OVER (PARTITION BY work_id ORDER BY ord, pos) AS place
        FROM (SELECT work_id, ord, {numbered("items", "pos", "token")} FROM (
            SELECT *, regexp_extract_all(lower({text}), '{token_pattern}') AS items FROM lines))),
    ahead AS (
        SELECT work_id, place, list(token) OVER (PARTITION BY work_id ORDER BY place
            ROWS BETWEEN CURRENT ROW AND (SELECT coalesce(max(len(path)), 1) FROM entries) FOLLOWING
        ) AS next FROM tokens),
    matches AS MATERIALIZED (
        SELECT *, place >= coalesce(max(free) OVER (PARTITION BY work_id ORDER BY place
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS unchallenged
        FROM (SELECT work_id, place, place + max(len(path)) AS free, max_by(path, len(path)) AS path
              FROM (SELECT *, unnest([next[:n + 1] FOR n IN range(len(next))]) AS path FROM ahead)
              SEMI JOIN entries USING (path) GROUP BY work_id, place)),
    linked AS MATERIALIZED (
        SELECT m.*, later.place AS successor FROM matches m
        ASOF LEFT JOIN matches later ON m.work_id = later.work_id AND m.free <= later.place),
    taken AS (
        FROM linked WHERE unchallenged
        UNION SELECT m.* FROM taken t
            JOIN linked m ON m.work_id = t.work_id AND m.place = t.successor)"""


LINES = "lines AS (SELECT DISTINCT work_id, ord, text FROM book_lines)"

ANNOTATED = f"""{LINES},
    annotated AS (
        SELECT *, row_number() OVER w AS linenumber,
            (count_if({IS_NUMBERED_HEADING}) OVER w)::BIGINT AS chapter
        FROM lines WINDOW w AS (PARTITION BY work_id ORDER BY ord))"""

TOKENS = f"""{ANNOTATED},
    tokens AS (
        SELECT work_id, ord, linenumber, chapter, linenumber // 80 AS index,
            {numbered("items", "pos", "word")}
        FROM (SELECT *, {split_words("text")} AS items FROM annotated))"""

CONTENT = (
    f"{TOKENS}, content AS (SELECT * FROM tokens ANTI JOIN stop_words USING (word))"
)

LABELLED = f"""{TOKENS},
    polarity AS (
        SELECT word, sentiment FROM sentiment_words WHERE lexicon = 'polarity' AND {HAS_POLARITY}),
    labelled AS (SELECT * FROM tokens JOIN polarity USING (word))"""

TRAJECTORIES = f"""{TOKENS},
    trajectories AS (
        SELECT *, positive - negative AS sentiment FROM (
            SELECT work_id, lexicon AS method, index, {POLARITY_COUNTS}
            FROM tokens JOIN sentiment_words USING (word)
            WHERE lexicon IN ('polarity', 'emotion') AND {HAS_POLARITY} GROUP BY ALL)
        UNION ALL
        SELECT work_id, 'scores', index, NULL, NULL, sum(score)::BIGINT
        FROM tokens JOIN word_scores USING (word) GROUP BY ALL)"""

SENTENCES = f"""{LINES},
    texts AS (SELECT work_id, string_agg(text, ' ' ORDER BY ord) AS text FROM lines GROUP BY 1),
    sentences AS (
        SELECT work_id, {numbered("items", "pos", "sentence", "BIGINT")}
        FROM (SELECT work_id, {sentences_of("text")} AS items FROM texts))"""

CHAPTER_LINES = f"""{LINES},
    chapter_lines AS (
        SELECT title, text,
            count_if({HAS_CHAPTER_PREFIX}) OVER (PARTITION BY title ORDER BY work_id, ord) AS chapter
        FROM lines JOIN works USING (work_id) WHERE title IS NOT NULL QUALIFY chapter > 0)"""

CHAPTER_COUNTS = f"""{CHAPTER_LINES},
    chapter_counts AS (
        SELECT title || '_' || chapter AS document, word, count(*) AS n
        FROM (SELECT title, chapter, unnest({split_words("text")}) AS word FROM chapter_lines)
        ANTI JOIN stop_words USING (word) GROUP BY ALL)"""

CELLS = """cells AS (
        SELECT document, term, sum(n)::BIGINT AS n
        FROM news_terms WHERE term IS NOT NULL AND n >= 1 GROUP BY ALL)"""

GAMMA = r"""keyed AS (
        SELECT *, CASE WHEN chapter IS NOT NULL
            THEN left(document, length(document) - length(chapter::VARCHAR) - 1) END AS title
        FROM (SELECT DISTINCT *,
                  nullif(regexp_extract(document, '_([1-9][0-9]{0,8})$', 1), '')::BIGINT AS chapter
              FROM study_shares)),
    gammas AS (
        SELECT study_id, title, chapter, topic, gamma
        FROM keyed WHERE chapter IS NOT NULL AND gamma IS NOT NULL)"""

CONSENSUS = f"""{GAMMA},
    classified AS (
        SELECT * FROM gammas
        QUALIFY gamma = max(gamma) OVER (PARTITION BY study_id, title, chapter)),
    claims AS (
        SELECT study_id, title AS consensus, topic, count(*) AS n FROM classified GROUP BY 1, 2, 3
        QUALIFY n = max(n) OVER (PARTITION BY study_id, title))"""

EDITIONS = """editions AS (
        SELECT * FROM book_files WHERE content <> ''
        QUALIFY row_number() OVER (
            PARTITION BY work_id ORDER BY fetched_at DESC, file_id DESC) = 1)"""

UPLOADS = rf"""upload_lines AS (
        SELECT upload_id, kind, {numbered("items", "line_no", "text", "BIGINT")}
        FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS items FROM lexicon_files)),
    upload_fields AS (
        SELECT *, [lower(trim(f, ' ')) FOR f IN string_split(text, chr(9))] AS fields,
            CASE WHEN len(fields) <> if(kind = 'stop', 1, 2) THEN 'fields'
                 WHEN list_contains(fields, '') THEN 'empty'
                 WHEN kind = 'scored' AND NOT regexp_full_match(fields[2], '[+-]?[0-5]')
                     THEN 'score'
            END AS problem
        FROM upload_lines WHERE trim(text, ' ') <> '' AND NOT starts_with(text, '#')),
    uploads AS (
        SELECT upload_id, kind, line_no, if(problem IS NULL, fields[1], NULL) AS word,
            if(problem IS NULL AND kind = 'labelled', fields[2], NULL) AS sentiment,
            if(problem IS NULL AND kind = 'scored', try_cast(fields[2] AS INT), NULL) AS score,
            problem
        FROM upload_fields)"""
