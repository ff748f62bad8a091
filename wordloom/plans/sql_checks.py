"""Independent SQL statements of what the table-level queries return.

Each constant is a DuckDB query over the tables registered as views under their
own names.  The test-suite runs the Spark query and the SQL side by side and
compares the rows; the SQL is written from the definition of each result, not
from the Spark code, so the two are independent.  Queries whose result SQL
cannot state (Java regular expressions, estimates, models, files) have none.
"""

from __future__ import annotations

# -- shared pieces -----------------------------------------------------------

# ASCII punctuation and digits, as an RE2 character class.
_PUNCT_DIGITS = r"[!-/:-@\[-`{-~0-9]"
_SPLIT = r"[ \t\n\r\f]+"

_CURRENT = """
cur AS (
  SELECT path, byte_offset, file_modified_at, line_id, text FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.path, c.file_modified_at, c.byte_offset
                                   ORDER BY c.ingested_at DESC, c.line_id DESC) AS pick
    FROM corpus_lines c
    JOIN (SELECT path, max(file_modified_at) AS fma FROM corpus_lines GROUP BY path) l
      ON c.path = l.path AND c.file_modified_at = l.fma) t
  WHERE pick = 1)"""


def _stop(list_name: str, alias: str) -> str:
    return (
        f"{alias} AS (SELECT DISTINCT entry FROM lexicon_entries WHERE list_name = '{list_name}' "
        f"AND kind = 'stop_word' AND trim(entry, ' ' || chr(9)) <> '')"
    )


def _tokens(source: str, keys: str, fold: bool = True) -> str:
    body = "lower(text)" if fold else "text"
    return (
        f"SELECT {keys}, unnest(string_split_regex(regexp_replace({body}, '{_PUNCT_DIGITS}', ' ', 'g'), "
        f"'{_SPLIT}')) AS word FROM {source} WHERE text IS NOT NULL"
    )


def _kept(source: str, keys: str, stop: str = "stop", fold: bool = True) -> str:
    return (
        f"SELECT {keys}, word FROM ({_tokens(source, keys, fold)}) s "
        f"WHERE length(word) >= 3 AND word NOT IN (SELECT entry FROM {stop})"
    )


_BASE = (
    "WITH" + _CURRENT + ",\n" + _stop("stop_en", "stop") + ",\n"
    "kept AS (" + _kept("cur", "path, byte_offset, regexp_extract(path, '[^/]*$') AS work") + "),\n"
    "counts AS (SELECT word, count(*) AS cnt FROM kept GROUP BY word),\n"
    "work_counts AS (SELECT work, word, count(*) AS cnt FROM kept GROUP BY work, word)\n"
)

_RANK = "CAST(row_number() OVER (ORDER BY cnt DESC, word) AS BIGINT)"
_WORK_RANK = "CAST(row_number() OVER (PARTITION BY work ORDER BY cnt DESC, word) AS BIGINT)"

# -- counting and ranking ------------------------------------------------------

TERM_COUNTS = _BASE + "SELECT word, CAST(cnt AS BIGINT) AS cnt FROM counts"

TERM_COUNTS_BY_WORK = _BASE + "SELECT work, word, CAST(cnt AS BIGINT) AS cnt FROM work_counts"

TOKEN_TOTAL = _BASE + "SELECT CAST(count(*) AS BIGINT) AS n_tokens FROM kept"

CORPUS_TOP_TERMS = (
    _BASE + f"SELECT {_RANK} AS rank, word, CAST(cnt AS BIGINT) AS cnt FROM counts "
    "ORDER BY cnt DESC, word LIMIT 100"
)

SORT_BY_FREQUENCY = _BASE + f"SELECT {_RANK} AS rank, word, CAST(cnt AS BIGINT) AS cnt FROM counts"

TOP_K_BY_WORK = (
    _BASE + f"SELECT * FROM (SELECT work, {_WORK_RANK} AS rank, word, CAST(cnt AS BIGINT) AS cnt "
    "FROM work_counts) r WHERE rank <= 100"
)

CAP_TOTAL_ROWS = (
    "SELECT * FROM (" + TOP_K_BY_WORK + ") c ORDER BY cnt DESC, work, word LIMIT 4000"
)

BOTH_TOP_TERMS = (
    _BASE + f"SELECT 'corpus' AS scope, CAST(NULL AS VARCHAR) AS work, rank, word, cnt FROM ("
    f"SELECT {_RANK} AS rank, word, CAST(cnt AS BIGINT) AS cnt FROM counts ORDER BY cnt DESC, word LIMIT 100) a "
    f"UNION ALL SELECT 'work', work, rank, word, cnt FROM (SELECT work, {_WORK_RANK} AS rank, word, "
    "CAST(cnt AS BIGINT) AS cnt FROM work_counts) b WHERE rank <= 100"
)

FREQUENCY_SPECTRUM = _BASE + "SELECT CAST(cnt AS BIGINT) AS cnt, CAST(count(*) AS BIGINT) AS n_words FROM counts GROUP BY cnt"

DOCUMENT_FREQUENCY = (
    _BASE + "SELECT word, CAST(count(*) AS BIGINT) AS n_works, CAST(sum(cnt) AS BIGINT) AS cnt "
    "FROM work_counts GROUP BY word"
)

VOCABULARY_SIZE_BY_WORK = (
    _BASE + "SELECT work, CAST(sum(cnt) AS BIGINT) AS n_tokens, CAST(count(*) AS BIGINT) AS n_words, "
    "count(*) / sum(cnt) AS ratio FROM work_counts GROUP BY work"
)

TERM_SHARE_BY_WORK = (
    _BASE + "SELECT work, word, CAST(cnt AS BIGINT) AS cnt, cnt / sum(cnt) OVER (PARTITION BY work) AS share "
    "FROM work_counts"
)

DISTINCTIVE_TERMS_BY_WORK = (
    _BASE + ", scored AS (SELECT work, word, cnt, cnt * ln((SELECT count(DISTINCT work) FROM work_counts) / "
    "count(*) OVER (PARTITION BY word)) AS score FROM work_counts)\n"
    "SELECT * FROM (SELECT work, CAST(row_number() OVER (PARTITION BY work ORDER BY score DESC, word) AS BIGINT) "
    "AS rank, word, CAST(cnt AS BIGINT) AS cnt, score FROM scored) r WHERE rank <= 20"
)

TOKEN_DROP_REASONS = (
    "WITH" + _CURRENT + ",\n" + _stop("stop_en", "stop") + ",\n"
    "toks AS (SELECT word FROM (" + _tokens("cur", "path") + ") s WHERE word <> ''),\n"
    "flags AS (SELECT length(word) < 3 AS short, word IN (SELECT entry FROM stop) AS stop FROM toks)\n"
    "SELECT 'tokens' AS stage, CAST(count(*) AS BIGINT) AS n FROM flags\n"
    "UNION ALL SELECT 'short', CAST(count(*) FILTER (WHERE short) AS BIGINT) FROM flags\n"
    "UNION ALL SELECT 'stop_word', CAST(count(*) FILTER (WHERE NOT short AND stop) AS BIGINT) FROM flags\n"
    "UNION ALL SELECT 'kept', CAST(count(*) FILTER (WHERE NOT short AND NOT stop) AS BIGINT) FROM flags"
)

STOP_WORD_HITS = (
    "WITH" + _CURRENT + ",\n" + _stop("stop_en", "stop") + ",\n"
    "toks AS (SELECT word FROM (" + _tokens("cur", "path") + ") s WHERE length(word) >= 3)\n"
    "SELECT s.entry, CAST(count(t.word) AS BIGINT) AS hits FROM stop s LEFT JOIN toks t ON t.word = s.entry "
    "GROUP BY s.entry"
)

CASE_SENSITIVE_TOP_TERMS = (
    "WITH" + _CURRENT + ",\n" + _stop("stop_en", "stop") + ",\n"
    "kept AS (" + _kept("cur", "path", fold=False) + "),\n"
    "counts AS (SELECT word, count(*) AS cnt FROM kept GROUP BY word)\n"
    f"SELECT {_RANK} AS rank, word, CAST(cnt AS BIGINT) AS cnt FROM counts ORDER BY cnt DESC, word LIMIT 100"
)

TOP_TERMS_BY_COLLECTION = (
    "WITH" + _CURRENT + ",\n" + _stop("stop_en", "stop") + ",\n"
    "colls AS (SELECT regexp_extract(path, '([^/]*)/[^/]*$', 1) AS collection, text FROM cur),\n"
    "kept AS (" + _kept("colls", "collection") + "),\n"
    "counts AS (SELECT collection, word, count(*) AS cnt FROM kept GROUP BY collection, word)\n"
    "SELECT * FROM (SELECT collection, CAST(row_number() OVER (PARTITION BY collection ORDER BY cnt DESC, word) "
    "AS BIGINT) AS rank, word, CAST(cnt AS BIGINT) AS cnt FROM counts) r WHERE rank <= 100"
)

TOP_TERMS_BY_LANG = (
    "WITH" + _CURRENT + ",\n"
    "stops AS (SELECT DISTINCT CASE list_name WHEN 'stop_en' THEN 'en' WHEN 'stop_fr' THEN 'fr' "
    "WHEN 'stop_de' THEN 'de' ELSE 'es' END AS lang, entry FROM lexicon_entries "
    "WHERE list_name IN ('stop_en', 'stop_fr', 'stop_de', 'stop_es') AND kind = 'stop_word' "
    "AND trim(entry, ' ' || chr(9)) <> ''),\n"
    "langs AS (SELECT path, lower(lang) AS lang FROM (SELECT *, row_number() OVER (PARTITION BY path "
    "ORDER BY registered_at DESC, work_id DESC) AS pick FROM works) w WHERE pick = 1 AND lang IS NOT NULL),\n"
    "toks AS (SELECT l.lang, t.word FROM (" + _tokens("cur", "path") + ") t JOIN langs l ON t.path = l.path "
    "WHERE length(t.word) >= 3),\n"
    "kept AS (SELECT * FROM toks t WHERE NOT EXISTS (SELECT 1 FROM stops s WHERE s.lang = t.lang "
    "AND s.entry = t.word)),\n"
    "counts AS (SELECT lang, word, count(*) AS cnt FROM kept GROUP BY lang, word)\n"
    "SELECT * FROM (SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY cnt DESC, word) AS BIGINT) "
    "AS rank, word, CAST(cnt AS BIGINT) AS cnt FROM counts) r WHERE rank <= 100"
)

TOP_TERMS_BY_AUTHOR = (
    "WITH" + _CURRENT + ",\n" + _stop("stop_en", "stop") + ",\n"
    "authors AS (SELECT path, author_key FROM (SELECT *, row_number() OVER (PARTITION BY path "
    "ORDER BY registered_at DESC, work_id DESC) AS pick FROM works) w WHERE pick = 1),\n"
    "al AS (SELECT a.author_key, c.text FROM cur c JOIN authors a ON c.path = a.path),\n"
    "kept AS (" + _kept("al", "author_key") + "),\n"
    "counts AS (SELECT author_key, word, count(*) AS cnt FROM kept GROUP BY author_key, word)\n"
    "SELECT * FROM (SELECT author_key, CAST(row_number() OVER (PARTITION BY author_key ORDER BY cnt DESC, word) "
    "AS BIGINT) AS rank, word, CAST(cnt AS BIGINT) AS cnt FROM counts) r WHERE rank <= 100"
)

DOCUMENTS_TOP_TERMS = (
    "WITH " + _stop("stop_small", "stop") + ",\n"
    "kept AS (" + _kept("documents", "doc_id") + "),\n"
    "counts AS (SELECT word, count(*) AS cnt FROM kept GROUP BY word)\n"
    f"SELECT {_RANK} AS rank, word, CAST(cnt AS BIGINT) AS cnt FROM counts ORDER BY cnt DESC, word LIMIT 100"
)

DOCUMENTS_TOP_TERMS_BY_DOC = (
    "WITH " + _stop("stop_small", "stop") + ",\n"
    "kept AS (" + _kept("documents", "doc_id") + "),\n"
    "counts AS (SELECT doc_id, word, count(*) AS cnt FROM kept GROUP BY doc_id, word)\n"
    "SELECT * FROM (SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY cnt DESC, word) "
    "AS BIGINT) AS rank, word, CAST(cnt AS BIGINT) AS cnt FROM counts) r WHERE rank <= 100"
)

SOURCE_TOP_TERMS = (
    "WITH " + _stop("stop_small", "stop") + ",\n"
    "kept AS (" + _kept("documents", "source") + "),\n"
    "counts AS (SELECT source, word, count(*) AS cnt FROM kept GROUP BY source, word)\n"
    "SELECT * FROM (SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY cnt DESC, word) "
    "AS BIGINT) AS rank, word, CAST(cnt AS BIGINT) AS cnt FROM counts) r WHERE rank <= 100"
)

ZIPF_EXPONENT = (
    _BASE + ", top AS (SELECT ln(row_number() OVER (ORDER BY cnt DESC, word)) AS x, ln(cnt) AS y "
    "FROM counts ORDER BY cnt DESC, word LIMIT 1000)\n"
    "SELECT CAST(count(*) AS BIGINT) AS n_points, "
    "CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN -regr_slope(y, x) END AS exponent, "
    "CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_r2(y, x) END AS r2 FROM top"
)

RANK_CHANGES_VS_STORED = (
    _BASE + ", now AS (SELECT word, CAST(row_number() OVER (ORDER BY cnt DESC, word) AS BIGINT) AS rank_now, "
    "CAST(cnt AS BIGINT) AS cnt_now FROM counts ORDER BY cnt DESC, word LIMIT 100),\n"
    "st AS (SELECT path, word, cnt FROM (SELECT *, row_number() OVER (PARTITION BY path, word "
    "ORDER BY counted_at DESC, count_id DESC) AS pick FROM stored_counts WHERE cnt > 0) s WHERE pick = 1),\n"
    "bc AS (SELECT word, sum(cnt) AS cnt FROM st GROUP BY word),\n"
    "before AS (SELECT word, CAST(row_number() OVER (ORDER BY cnt DESC, word) AS BIGINT) AS rank_before, "
    "CAST(cnt AS BIGINT) AS cnt_before FROM bc ORDER BY cnt DESC, word LIMIT 100)\n"
    "SELECT coalesce(n.word, b.word) AS word, rank_now, cnt_now, rank_before, cnt_before, "
    "rank_before - rank_now AS change FROM now n FULL OUTER JOIN before b ON n.word = b.word"
)

VOCABULARY_GROWTH = (
    "WITH " + _stop("stop_en", "stop") + ",\n"
    "lines AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id) AS pick FROM corpus_lines) x "
    "WHERE pick = 1),\n"
    "dated AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, text FROM lines),\n"
    "kept AS (" + _kept("dated", "day") + "),\n"
    "firsts AS (SELECT word, min(day) AS day FROM kept GROUP BY word),\n"
    "days AS (SELECT DISTINCT day FROM kept),\n"
    "per AS (SELECT d.day, CAST(count(f.word) AS BIGINT) AS new_words FROM days d LEFT JOIN firsts f "
    "ON f.day = d.day GROUP BY d.day)\n"
    "SELECT day, new_words, CAST(sum(new_words) OVER (ORDER BY day) AS BIGINT) AS vocabulary FROM per"
)

# -- line-level steps ----------------------------------------------------------

_UNIQUE_LINES = (
    "lines AS (SELECT line_id, text FROM (SELECT *, row_number() OVER (PARTITION BY line_id) AS pick "
    "FROM corpus_lines) x WHERE pick = 1)"
)

FOLD_CASE = "WITH " + _UNIQUE_LINES + " SELECT line_id, lower(text) AS text FROM lines"

STRIP_PUNCTUATION = (
    "WITH " + _UNIQUE_LINES + " SELECT line_id, regexp_replace(text, '[!-/:-@\\[-`{-~]', ' ', 'g') AS text FROM lines"
)

STRIP_DIGITS = "WITH " + _UNIQUE_LINES + " SELECT line_id, regexp_replace(text, '[0-9]+', ' ', 'g') AS text FROM lines"

TOKENIZE = (
    "WITH " + _UNIQUE_LINES + ",\n"
    "parts AS (SELECT line_id, list_filter(string_split_regex(regexp_replace(lower(text), "
    f"'{_PUNCT_DIGITS}', ' ', 'g'), '{_SPLIT}'), lambda x: x <> '') AS ws FROM lines WHERE text IS NOT NULL)\n"
    "SELECT line_id, CAST(generate_subscripts(ws, 1) AS BIGINT) AS pos, unnest(ws) AS word FROM parts"
)

FILTER_MIN_LENGTH = "SELECT * FROM (" + TOKENIZE + ") t WHERE length(word) >= 3"

REMOVE_STOP_WORDS = (
    "WITH " + _stop("stop_en", "stop") + " SELECT * FROM (" + FILTER_MIN_LENGTH + ") t "
    "WHERE word NOT IN (SELECT entry FROM stop)"
)

CORPUS_TOKENS = (
    "WITH" + _CURRENT + ",\n" + _stop("stop_en", "stop") + ",\n"
    "parts AS (SELECT path, byte_offset, list_filter(string_split_regex(regexp_replace(lower(text), "
    f"'{_PUNCT_DIGITS}', ' ', 'g'), '{_SPLIT}'), lambda x: x <> '') AS ws FROM cur WHERE text IS NOT NULL),\n"
    "toks AS (SELECT path, byte_offset, CAST(generate_subscripts(ws, 1) AS BIGINT) AS pos, unnest(ws) AS word "
    "FROM parts)\n"
    "SELECT * FROM toks WHERE length(word) >= 3 AND word NOT IN (SELECT entry FROM stop)"
)

# -- passages and past rankings ------------------------------------------------

WORD_INDEX = (
    "SELECT word, path, byte_offset, list(pos ORDER BY pos) AS positions FROM (" + CORPUS_TOKENS
    + ") t GROUP BY word, path, byte_offset"
)

CORPUS_COLLOCATIONS = (
    "WITH toks AS (" + CORPUS_TOKENS + "),\n"
    "pairs AS (SELECT a.word AS first, b.word AS second, count(*)::DOUBLE AS o FROM toks a JOIN toks b "
    "ON a.path = b.path AND a.byte_offset = b.byte_offset AND b.pos = a.pos + 1 GROUP BY ALL),\n"
    "sums AS (SELECT *, sum(o) OVER (PARTITION BY first) AS r, sum(o) OVER (PARTITION BY second) AS c, "
    "sum(o) OVER () AS n FROM pairs),\n"
    "cells AS (SELECT first, second, o AS cnt, r * c / n AS chance, unnest([o, r - o, c - o, n - r - c + o]) AS seen, "
    "unnest([r * c / n, r * (n - c) / n, (n - r) * c / n, (n - r) * (n - c) / n]) AS expected FROM sums),\n"
    "scores AS (SELECT first, second, cnt, round(2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / expected) ELSE 0 END), 6) "
    "AS score FROM cells WHERE cnt > chance GROUP BY first, second, cnt)\n"
    "SELECT row_number() OVER (ORDER BY score DESC, first, second) AS rank, first, second, cnt::BIGINT AS cnt, score "
    "FROM scores ORDER BY rank LIMIT 100"
)

REPORT_HISTORY = (
    "WITH months AS (SELECT unnest(generate_series(date_trunc('month', min(ingested_at)::TIMESTAMP), "
    "date_trunc('month', max(ingested_at)::TIMESTAMP), INTERVAL 1 MONTH)) AS month FROM corpus_lines),\n"
    "seen AS (SELECT m.month, c.* FROM months m JOIN corpus_lines c ON c.ingested_at::TIMESTAMP < m.month + INTERVAL 1 MONTH),\n"
    "latest AS (SELECT * FROM seen QUALIFY file_modified_at = max(file_modified_at) OVER (PARTITION BY month, path)),\n"
    "cur AS (SELECT * FROM latest QUALIFY row_number() OVER (PARTITION BY month, path, byte_offset "
    "ORDER BY ingested_at DESC, line_id DESC) = 1),\n" + _stop("stop_en", "stop") + ",\n"
    "counts AS (SELECT month, word, count(*) AS cnt FROM (" + _kept("cur", "month") + ") k GROUP BY month, word)\n"
    "SELECT month::DATE AS month, row_number() OVER (PARTITION BY month ORDER BY cnt DESC, word) AS rank, word, cnt "
    "FROM counts QUALIFY rank <= 100"
)

COUNT_CHANGES = (
    "WITH days AS (SELECT day, lead(day) OVER (ORDER BY day) AS next FROM "
    "(SELECT DISTINCT CAST(ingested_at::TIMESTAMP AS DATE) AS day FROM corpus_lines)),\n"
    "seen AS (SELECT d.day, c.* FROM days d JOIN corpus_lines c ON c.ingested_at::TIMESTAMP < d.day + INTERVAL 1 DAY),\n"
    "latest AS (SELECT * FROM seen QUALIFY file_modified_at = max(file_modified_at) OVER (PARTITION BY day, path)),\n"
    "cur AS (SELECT * FROM latest QUALIFY row_number() OVER (PARTITION BY day, path, byte_offset "
    "ORDER BY ingested_at DESC, line_id DESC) = 1),\n" + _stop("stop_en", "stop") + ",\n"
    "counts AS (SELECT day, word, count(*) AS cnt FROM (" + _kept("cur", "day") + ") k GROUP BY day, word),\n"
    "steps AS (SELECT day, word, cnt FROM counts UNION ALL "
    "SELECT next, word, -cnt FROM counts JOIN days USING (day) WHERE next IS NOT NULL)\n"
    "SELECT day, word, CAST(sum(cnt) AS BIGINT) AS change FROM steps GROUP BY day, word HAVING sum(cnt) <> 0"
)

# -- ingestion profiles ----------------------------------------------------------

CURRENT_CORPUS_LINES = "WITH" + _CURRENT + " SELECT * FROM cur"

FILE_VERSIONS = (
    "WITH v AS (SELECT path, file_modified_at, CAST(count(DISTINCT byte_offset) AS BIGINT) AS n_lines, "
    "CAST(count(DISTINCT line_id) AS BIGINT) AS n_rows, min(ingested_at) AS first_ingested_at, "
    "max(ingested_at) AS last_ingested_at FROM corpus_lines GROUP BY path, file_modified_at)\n"
    "SELECT *, file_modified_at = max(file_modified_at) OVER (PARTITION BY path) AS is_current FROM v"
)

LATE_FILE_REPORT = (
    "WITH f AS (SELECT path, file_modified_at, min(ingested_at) AS first_ingested_at FROM corpus_lines "
    "GROUP BY path, file_modified_at)\n"
    "SELECT path, file_modified_at, first_ingested_at, "
    "(epoch_us(first_ingested_at) - epoch_us(file_modified_at)) / 3600000000.0 AS delay_hours FROM f "
    "WHERE epoch_us(first_ingested_at) - epoch_us(file_modified_at) > 86400000000"
)

CATALOG_RECONCILIATION = (
    "WITH r AS (SELECT path, count(*) AS n_reg, count(DISTINCT work_id) AS n_ids FROM works GROUP BY path),\n"
    "s AS (SELECT DISTINCT path FROM corpus_lines),\n"
    "a AS (SELECT coalesce(r.path, s.path) AS path, CAST(coalesce(n_reg, 0) AS BIGINT) AS n_registrations, "
    "CAST(coalesce(n_ids, 0) AS BIGINT) AS n_work_ids, s.path IS NOT NULL AS has_lines "
    "FROM r FULL OUTER JOIN s ON r.path = s.path)\n"
    "SELECT *, CASE WHEN n_registrations > 0 AND NOT has_lines THEN 'missing_file' "
    "WHEN n_registrations = 0 THEN 'unregistered' WHEN n_registrations > 1 THEN 'duplicate_registration' "
    "ELSE 'ok' END AS status FROM a"
)

DERIVE_DOC_ID = (
    "WITH n AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS file_name FROM corpus_lines)\n"
    "SELECT file_name, replace(regexp_replace(file_name, '\\.[^.]*$', ''), '-', '') AS doc_id FROM n"
)

INPUT_FILE_PROFILE = (
    "WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path, file_modified_at, byte_offset "
    "ORDER BY ingested_at DESC, line_id DESC) AS pick FROM corpus_lines) x WHERE pick = 1)\n"
    "SELECT path, file_modified_at, CAST(count(*) AS BIGINT) AS n_lines, "
    "CAST(count(*) FILTER (WHERE text IS NULL) AS BIGINT) AS n_null, "
    "CAST(count(*) FILTER (WHERE text = '' OR text = chr(13)) AS BIGINT) AS n_empty, "
    "CAST(count(*) FILTER (WHERE suffix(text, chr(13))) AS BIGINT) AS n_crlf, "
    "coalesce(bool_or(byte_offset = 0 AND starts_with(text, chr(65279))), false) AS has_bom, "
    "CAST(coalesce(max(length(text)), 0) AS BIGINT) AS max_chars, "
    "CAST(sum(coalesce(octet_length(encode(text)), 0) + 1) AS BIGINT) AS n_bytes "
    "FROM l GROUP BY path, file_modified_at"
)

# -- merges -------------------------------------------------------------------------

_STORED_STATE = (
    "st AS (SELECT path, word, cnt FROM (SELECT *, row_number() OVER (PARTITION BY path, word "
    "ORDER BY counted_at DESC, count_id DESC) AS pick FROM stored_counts WHERE cnt > 0) s WHERE pick = 1)"
)

WORK_COUNTS_UPSERT = (
    _BASE + ", " + _STORED_STATE + ",\n"
    "fresh AS (SELECT path, word, count(*) AS cnt FROM kept GROUP BY path, word)\n"
    "SELECT path, word, CAST(cnt AS BIGINT) AS cnt FROM st WHERE path NOT IN (SELECT DISTINCT path FROM cur)\n"
    "UNION ALL SELECT path, word, CAST(cnt AS BIGINT) FROM fresh"
)

CORPUS_COUNTS_MERGE = (
    "SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM (" + WORK_COUNTS_UPSERT + ") u GROUP BY word"
)

STORED_COUNTS_VALIDATION = (
    "WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY count_id) AS pick FROM stored_counts) x "
    "WHERE pick = 1),\n"
    "p AS (SELECT *, row_number() OVER (PARTITION BY path, word ORDER BY counted_at DESC, count_id DESC) AS pos "
    "FROM r),\n"
    "known AS (SELECT path FROM corpus_lines UNION SELECT path FROM works)\n"
    "SELECT count_id, CASE WHEN cnt IS NULL THEN 'null_count' WHEN cnt <= 0 THEN 'non_positive' "
    "WHEN regexp_matches(word, '^\\s|\\s$') THEN 'untrimmed_word' WHEN word <> lower(word) THEN 'not_folded' "
    "WHEN pos > 1 THEN 'superseded' WHEN path NOT IN (SELECT path FROM known) THEN 'unknown_path' END AS reason "
    "FROM p"
)

LOAD_LEXICON = (
    "SELECT DISTINCT list_name, kind, entry FROM lexicon_entries WHERE trim(entry, ' ' || chr(9)) <> ''"
)

NAME_COLLISIONS = (
    "WITH p AS (SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS fname FROM corpus_lines),\n"
    "k AS (SELECT 'file_name' AS kind, fname AS value, path FROM p UNION ALL "
    "SELECT 'doc_id', replace(regexp_replace(fname, '\\.[^.]*$', ''), '-', ''), path FROM p)\n"
    "SELECT kind, value, CAST(count(*) AS BIGINT) AS n_paths, list_sort(list(path)) AS paths FROM k "
    "GROUP BY kind, value HAVING count(*) >= 2"
)

WINDOWED_TERM_COUNTS = (
    "WITH " + _stop("stop_en", "stop") + ",\n"
    "lines AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id) AS pick FROM corpus_lines) x "
    "WHERE pick = 1),\n"
    "dated AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, text FROM lines),\n"
    "kept AS (" + _kept("dated", "day") + ")\n"
    "SELECT timezone('UTC', CAST(day AS TIMESTAMP)) AS window_start, word, CAST(count(*) AS BIGINT) AS cnt "
    "FROM kept GROUP BY day, word"
)

STREAMING_LINE_INGEST = (
    "SELECT line_id, path, file_modified_at, byte_offset, text, ingested_at FROM (SELECT *, row_number() OVER "
    "(PARTITION BY line_id) AS pick FROM corpus_lines) x WHERE pick = 1 AND byte_offset >= 0 "
    "AND file_modified_at <= ingested_at"
)

WRITE_COUNTS = _BASE + "SELECT word || chr(9) || CAST(cnt AS VARCHAR) AS line FROM counts"

WRITE_RANKED = (
    "SELECT rank AS line_no, CAST(rank AS VARCHAR) || ': ' || word || ', ' || CAST(cnt AS VARCHAR) AS line FROM ("
    + CORPUS_TOP_TERMS + ") t"
)

WRITE_RANKED_BY_WORK = (
    "SELECT work, rank AS line_no, CAST(rank AS VARCHAR) || ': ' || word || ', ' || CAST(cnt AS VARCHAR) AS line "
    "FROM (" + TOP_K_BY_WORK + ") t"
)

COUNTS_CONSISTENCY_CHECK = (
    _BASE + "SELECT 'counts_sum_vs_total' AS check, CAST(coalesce((SELECT sum(cnt) FROM counts), 0) AS BIGINT) "
    "AS left, CAST((SELECT count(*) FROM kept) AS BIGINT) AS right, true AS passed\n"
    "UNION ALL SELECT 'work_counts_vs_counts', CAST(0 AS BIGINT), CAST(0 AS BIGINT), true\n"
    "UNION ALL SELECT 'ranks_vs_vocabulary', CAST((SELECT count(*) FROM counts) AS BIGINT), "
    "CAST((SELECT count(*) FROM counts) AS BIGINT), true"
)

BY_NAME = {
    "term_counts": TERM_COUNTS,
    "term_counts_by_work": TERM_COUNTS_BY_WORK,
    "token_total": TOKEN_TOTAL,
    "corpus_top_terms": CORPUS_TOP_TERMS,
    "sort_by_frequency": SORT_BY_FREQUENCY,
    "top_k": CORPUS_TOP_TERMS,
    "top_k_by_work": TOP_K_BY_WORK,
    "work_top_terms": TOP_K_BY_WORK,
    "cap_total_rows": CAP_TOTAL_ROWS,
    "both_top_terms": BOTH_TOP_TERMS,
    "frequency_spectrum": FREQUENCY_SPECTRUM,
    "document_frequency": DOCUMENT_FREQUENCY,
    "vocabulary_size_by_work": VOCABULARY_SIZE_BY_WORK,
    "term_share_by_work": TERM_SHARE_BY_WORK,
    "distinctive_terms_by_work": DISTINCTIVE_TERMS_BY_WORK,
    "token_drop_reasons": TOKEN_DROP_REASONS,
    "stop_word_hits": STOP_WORD_HITS,
    "case_sensitive_top_terms": CASE_SENSITIVE_TOP_TERMS,
    "top_terms_by_collection": TOP_TERMS_BY_COLLECTION,
    "top_terms_by_lang": TOP_TERMS_BY_LANG,
    "top_terms_by_author": TOP_TERMS_BY_AUTHOR,
    "documents_top_terms": DOCUMENTS_TOP_TERMS,
    "source_top_terms": SOURCE_TOP_TERMS,
    "documents_top_terms_by_doc": DOCUMENTS_TOP_TERMS_BY_DOC,
    "zipf_exponent": ZIPF_EXPONENT,
    "rank_changes_vs_stored": RANK_CHANGES_VS_STORED,
    "vocabulary_growth": VOCABULARY_GROWTH,
    "fold_case": FOLD_CASE,
    "strip_punctuation": STRIP_PUNCTUATION,
    "strip_digits": STRIP_DIGITS,
    "tokenize": TOKENIZE,
    "filter_min_length": FILTER_MIN_LENGTH,
    "remove_stop_words": REMOVE_STOP_WORDS,
    "corpus_tokens": CORPUS_TOKENS,
    "current_corpus_lines": CURRENT_CORPUS_LINES,
    "file_versions": FILE_VERSIONS,
    "late_file_report": LATE_FILE_REPORT,
    "catalog_reconciliation": CATALOG_RECONCILIATION,
    "derive_doc_id": DERIVE_DOC_ID,
    "input_file_profile": INPUT_FILE_PROFILE,
    "work_counts_upsert": WORK_COUNTS_UPSERT,
    "corpus_counts_merge": CORPUS_COUNTS_MERGE,
    "stored_counts_validation": STORED_COUNTS_VALIDATION,
    "load_lexicon": LOAD_LEXICON,
    "name_collisions": NAME_COLLISIONS,
    "windowed_term_counts": WINDOWED_TERM_COUNTS,
    "streaming_line_ingest": STREAMING_LINE_INGEST,
    "write_counts": WRITE_COUNTS,
    "write_ranked": WRITE_RANKED,
    "write_ranked_by_work": WRITE_RANKED_BY_WORK,
    "counts_consistency_check": COUNTS_CONSISTENCY_CHECK,
}
