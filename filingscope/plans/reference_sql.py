"""Reference SQL (DuckDB dialect) stating what several jobs return, used by the tests as an oracle.

Each constant is a complete query over views named after the landed tables
(filing_arrivals, page_log, ingest_progress, topic_dictionary). Shared
fragments are spelled once below and pasted into the queries.
"""

# Unicode white space, spelled out (RE2's \s is ASCII only).
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NOT_WORD = r"[^\p{L}\p{N}_\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_SUFFIXES = "(?:(?:^| )(?:inc|incorporated|llc|corp|corporation|co|company|ltd|llp|lp|pllc|pc|na))+$"
_TS = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _full_key(x: str) -> str:
    s = f"regexp_replace(lower(coalesce({x}, '')), '\\([^)]*\\)', ' ', 'g')"
    s = f"regexp_replace({s}, '{_NOT_WORD}', ' ', 'g')"
    return f"trim(regexp_replace({s}, '{_WS}+', ' ', 'g'))"


def _key(x: str) -> str:
    return f"regexp_replace({_full_key(x)}, '{_SUFFIXES}', '')"


def _hash63(x: str) -> str:
    return f"(('0x' || substr(sha1({x}), 1, 16))::UBIGINT % 9223372036854775808::UBIGINT)::BIGINT"


def _int_id(x: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({x}), '^-?[0-9]+$') THEN TRY_CAST(trim({x}) AS BIGINT) END)"


def _clock(x: str) -> str:
    parts = (f"regexp_extract({x}, '{_TS}', 1) || ' ' || regexp_extract({x}, '{_TS}', 2) || "
             f"substr(regexp_extract({x}, '{_TS}', 3), 1, 7)")
    return f"(CASE WHEN regexp_matches({x}, '{_TS}') THEN TRY_CAST({parts} AS TIMESTAMP) END)"


def _num(x: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({x}), '{_NUM}') THEN TRY_CAST(trim({x}) AS DOUBLE) END)"


def _date(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN TRY_CAST({x} AS DATE) END)"


def _client_id(idc: str, namec: str) -> str:
    return (f"coalesce({_int_id(idc)}, CASE WHEN {namec} IS NOT NULL AND {namec} <> '' "
            f"THEN -{_hash63(chr(39) + 'client|' + chr(39) + ' || ' + _key(namec))} END)")


_LATEST = """latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY filing_uuid ORDER BY run_no DESC, page_no DESC, position DESC) AS rn
    FROM filing_arrivals WHERE filing_uuid IS NOT NULL AND regexp_matches(filing_uuid, '\\S'))
  WHERE rn = 1)"""

_ACTS = f"""{_LATEST},
acts_raw AS (
  SELECT filing_uuid, pos AS position, lobbying_activities[pos + 1] AS a
  FROM (SELECT filing_uuid, lobbying_activities, unnest(range(coalesce(len(lobbying_activities), 0))) AS pos FROM latest)),
acts AS (
  SELECT {_hash63("filing_uuid || '|' || CAST(position AS VARCHAR)")} AS activity_id, filing_uuid, position::INTEGER AS position,
         a.general_issue_code AS general_issue_code, a.general_issue_code_display AS general_issue_code_display,
         a.description AS description, a.foreign_entity_issues AS foreign_entity_issues,
         a.government_entities AS government_entities, a.lobbyists AS lobbyists
  FROM acts_raw)"""

_FILINGS = f"""{_LATEST},
filings AS (
  SELECT filing_uuid, filing_type, filing_type_display, filing_year, filing_period, filing_period_display,
         filing_document_url, {_clock('dt_posted')} AS dt_posted, {_date('termination_date')} AS termination_date,
         {_num('income')} AS income, {_num('expenses')} AS expenses, expenses_method, posted_by_name,
         registrant.id AS registrant_id,
         CASE WHEN client IS NOT NULL THEN {_client_id('client.id', 'client.name')} END AS client_id
  FROM latest)"""

_CLIENTS = f"""clients AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {_client_id('client.id', 'client.name')} AS client_id, client.name AS name, {_key('client.name')} AS name_norm,
           client.general_description AS general_description, client.client_government_entity AS client_government_entity,
           CAST(client.client_self_select AS VARCHAR) AS client_self_select, client.state AS state, client.country AS country,
           client.ppb_state AS ppb_state, client.ppb_country AS ppb_country, {_date('client.effective_date')} AS effective_date,
           row_number() OVER (PARTITION BY {_client_id('client.id', 'client.name')}
                              ORDER BY run_no DESC, page_no DESC, position DESC) AS rn
    FROM filing_arrivals WHERE client IS NOT NULL)
  WHERE rn = 1 AND client_id IS NOT NULL)"""

EXTRACT_FILINGS_SQL = f"WITH {_FILINGS} SELECT * FROM filings"

EXTRACT_ACTIVITIES_SQL = f"""WITH {_ACTS}
SELECT activity_id, filing_uuid, position, general_issue_code, general_issue_code_display, description,
       foreign_entity_issues FROM acts"""

EXTRACT_ACTIVITY_ENTITIES_SQL = f"""WITH {_ACTS}
SELECT activity_id, e.id AS entity_id, e.name AS entity_name
FROM (SELECT activity_id, unnest(government_entities) AS e FROM acts)"""

EXTRACT_ACTIVITY_LOBBYISTS_SQL = f"""WITH {_ACTS}
SELECT activity_id, l.lobbyist.id AS lobbyist_id, l.covered_position AS covered_position, l.new AS is_new
FROM (SELECT activity_id, unnest(lobbyists) AS l FROM acts) WHERE l.lobbyist.id IS NOT NULL"""

EXTRACT_LOBBYISTS_SQL = f"""WITH acts AS (
  SELECT run_no, page_no, position, apos, lobbying_activities[apos + 1].lobbyists AS ls
  FROM (SELECT run_no, page_no, position, lobbying_activities,
               unnest(range(coalesce(len(lobbying_activities), 0))) AS apos FROM filing_arrivals)),
people AS (
  SELECT run_no, page_no, position, apos, lpos, ls[lpos + 1].lobbyist AS p
  FROM (SELECT *, unnest(range(coalesce(len(ls), 0))) AS lpos FROM acts)),
latest AS (
  SELECT * FROM (SELECT p, row_number() OVER (PARTITION BY p.id ORDER BY run_no DESC, page_no DESC, position DESC,
                                                 apos DESC, lpos DESC) AS rn
                 FROM people WHERE p.id IS NOT NULL) WHERE rn = 1)
SELECT p.id AS lobbyist_id, p.prefix AS prefix, p.first_name AS first_name, p.middle_name AS middle_name,
       p.last_name AS last_name, p.suffix AS suffix,
       {_key("concat_ws(' ', nullif(p.first_name, ''), nullif(p.last_name, ''))")} AS name_norm
FROM latest"""

EXTRACT_REGISTRANTS_SQL = f"""SELECT registrant.id AS registrant_id, {_int_id('registrant.house_registrant_id')} AS house_registrant_id,
       registrant.name AS name, {_key('registrant.name')} AS name_norm, registrant.description AS description,
       registrant.address_1 AS address_1, registrant.address_2 AS address_2, registrant.city AS city,
       registrant.state AS state, registrant.zip AS zip, registrant.country AS country,
       registrant.ppb_country AS ppb_country, registrant.contact_name AS contact_name,
       {_clock('registrant.dt_updated')} AS dt_updated
FROM (SELECT *, row_number() OVER (PARTITION BY registrant.id ORDER BY run_no DESC, page_no DESC, position DESC) AS rn
      FROM filing_arrivals WHERE registrant.id IS NOT NULL) WHERE rn = 1"""

EXTRACT_CLIENTS_SQL = f"WITH {_CLIENTS} SELECT * FROM clients"

CLIENT_NAME_KEYS_SQL = f"""SELECT name, {_key('name')} AS name_key, {_full_key('name')} AS name_key_full
FROM (SELECT DISTINCT client.name AS name FROM filing_arrivals WHERE client.name IS NOT NULL)"""

RESOLVE_CLIENT_IDS_SQL = f"""SELECT raw_id, raw_name, {_int_id('raw_id')} AS parsed_id,
       {_client_id('raw_id', 'raw_name')} AS resolved_id,
       CASE WHEN {_int_id('raw_id')} IS NOT NULL THEN 'id'
            WHEN {_client_id('raw_id', 'raw_name')} IS NOT NULL THEN 'name' ELSE 'none' END AS source
FROM (SELECT DISTINCT client.id AS raw_id, client.name AS raw_name FROM filing_arrivals WHERE client IS NOT NULL)"""

READ_LANDED_FILINGS_SQL = f"""SELECT run_no, page_no, position, filing_uuid, filing_year, {_clock('dt_posted')} AS posted_at,
       CASE WHEN regexp_matches(trim(income), '{_NUM}') THEN TRY_CAST(trim(income) AS DECIMAL(18,2)) END AS income_amount,
       CASE WHEN regexp_matches(trim(expenses), '{_NUM}') THEN TRY_CAST(trim(expenses) AS DECIMAL(18,2)) END AS expenses_amount,
       CAST(coalesce(len(lobbying_activities), 0) AS INTEGER) AS n_activities
FROM (SELECT DISTINCT * FROM filing_arrivals)"""

FILING_ISSUE_CODES_SQL = f"""WITH {_ACTS}
SELECT filing_uuid, list_sort(list_distinct(list(general_issue_code))) AS issue_codes FROM acts GROUP BY filing_uuid"""

FILING_ENTITIES_SQL = f"""WITH {_ACTS}, ents AS (SELECT filing_uuid, unnest(government_entities) AS e FROM acts)
SELECT filing_uuid, list_sort(list_distinct(list(e.name))) AS government_entities FROM ents GROUP BY filing_uuid"""

ORG_FIRST_SEEN_SQL = f"""WITH {_FILINGS}, {_CLIENTS},
j AS (SELECT f.dt_posted, c.client_id, c.name, c.name_norm FROM filings f JOIN clients c ON f.client_id = c.client_id
      WHERE c.name_norm <> '')
SELECT name_norm, CAST(min(dt_posted) AS DATE) AS first_date,
       arg_min(name, (dt_posted, client_id)) FILTER (WHERE dt_posted IS NOT NULL) AS display_name,
       arg_min(client_id, (dt_posted, client_id)) FILTER (WHERE dt_posted IS NOT NULL) AS first_client_id
FROM j GROUP BY name_norm"""

FLAG_FIRST_TIME_SQL = f"""WITH {_FILINGS}, {_CLIENTS},
firsts AS (SELECT c.name_norm, CAST(min(f.dt_posted) AS DATE) AS first_date
           FROM filings f JOIN clients c ON f.client_id = c.client_id WHERE c.name_norm <> '' GROUP BY c.name_norm)
SELECT f.filing_uuid, coalesce(fs.first_date = CAST(f.dt_posted AS DATE), false) AS is_first_time_org
FROM filings f LEFT JOIN clients c ON f.client_id = c.client_id LEFT JOIN firsts fs ON c.name_norm = fs.name_norm"""

YEAR_COVERAGE_SQL = """WITH y AS (
  SELECT DISTINCT TRY_CAST(split_part(key, '_', -1) AS INTEGER) AS year FROM ingest_progress
  WHERE starts_with(key, 'backfill_done_') AND value = '1'),
l AS (SELECT coalesce(list_sort(list(year) FILTER (WHERE year IS NOT NULL)), []::INTEGER[]) AS ys FROM y)
SELECT ys AS years_covered,
       coalesce(len(ys) > 0 AND list_max(ys) - list_min(ys) + 1 = len(ys) AND list_min(ys) <= 2013, false)
         AS first_time_reliable
FROM l"""

_KW = "(^|[^A-Za-z0-9_])(?i:{alts})([^A-Za-z0-9_]|$)"

MATCH_KEYWORDS_SQL = f"""WITH {_ACTS}
SELECT activity_id, filing_uuid, general_issue_code FROM acts
WHERE general_issue_code IN ('TRF', 'TRA')
  AND regexp_matches(description, '{_KW.format(alts="steel|safeguard duty|r&d credit")}')"""

SEARCH_ACTIVITIES_SQL = f"""WITH {_ACTS}
SELECT activity_id, filing_uuid FROM acts
WHERE (coalesce(general_issue_code = 'TRF', false)
       AND regexp_matches(coalesce(description, ''), '{_KW.format(alts="steel")}')
       AND NOT regexp_matches(coalesce(description, ''), '{_KW.format(alts="aluminum")}'))
   OR regexp_matches(coalesce(description, ''), '{_KW.format(alts="forest management")}')"""

RESUME_BACKFILL_PLAN_SQL = """WITH years AS (SELECT range::INTEGER AS filing_year FROM range(1999, 2027)),
done AS (SELECT DISTINCT TRY_CAST(split_part(key, '_', -1) AS INTEGER) AS y FROM ingest_progress
         WHERE starts_with(key, 'backfill_done_') AND value = '1'),
saved AS (SELECT TRY_CAST(split_part(key, '_', -1) AS INTEGER) AS y, max(TRY_CAST(trim(value) AS INTEGER)) AS p
          FROM ingest_progress WHERE starts_with(key, 'backfill_page_') GROUP BY 1),
logged AS (SELECT filing_year AS y, max(page_no) AS p, count(DISTINCT page_no) AS n FROM page_log
           WHERE run_kind = 'backfill' AND filing_year IS NOT NULL GROUP BY 1)
SELECT filing_year, coalesce(greatest(s.p, l.p), s.p, l.p, 0) AS last_page,
       coalesce(greatest(s.p, l.p), s.p, l.p, 0) + 1 AS start_page, coalesce(l.n, 0) AS pages_landed
FROM years LEFT JOIN saved s ON s.y = filing_year LEFT JOIN logged l ON l.y = filing_year
WHERE filing_year NOT IN (SELECT y FROM done WHERE y IS NOT NULL)"""

RECORD_BACKFILL_PROGRESS_SQL = """WITH logged AS (
  SELECT filing_year, max(page_no) AS p, bool_or(next_url IS NULL) AS finished FROM page_log
  WHERE run_kind = 'backfill' AND filing_year IS NOT NULL GROUP BY 1),
updates AS (
  SELECT 'backfill_page_' || filing_year AS key, CAST(p AS VARCHAR) AS value FROM logged
  UNION ALL SELECT 'backfill_done_' || filing_year, '1' FROM logged WHERE finished)
SELECT key, value FROM ingest_progress WHERE key NOT IN (SELECT key FROM updates)
UNION ALL SELECT key, value FROM updates"""

VALIDATE_ARRIVALS_SQL = f"""WITH d AS (SELECT DISTINCT * FROM filing_arrivals),
r AS (
  SELECT run_no, page_no, position, filing_uuid, unnest([
    CASE WHEN filing_uuid IS NULL OR NOT regexp_matches(filing_uuid, '\\S') THEN 'missing_uuid' END,
    CASE WHEN {_clock('dt_posted')} IS NULL THEN 'bad_posted_at' END,
    CASE WHEN client IS NOT NULL AND client.id IS NOT NULL AND {_int_id('client.id')} IS NULL THEN 'bad_client_id' END,
    CASE WHEN client IS NULL OR ({_int_id('client.id')} IS NULL AND (client.name IS NULL OR client.name = ''))
         THEN 'no_client_identity' END]) AS rule
  FROM d)
SELECT * FROM r WHERE rule IS NOT NULL"""

PAGE_LOG_AUDIT_SQL = """WITH per_page AS (
  SELECT run_no, page_no, count(*) AS log_rows, min(n_results) AS min_n, max(n_results) AS max_n,
         bool_or(next_url IS NOT NULL) AS has_next FROM page_log GROUP BY 1, 2),
bounds AS (SELECT run_no, min(page_no) AS lo, max(page_no) AS hi FROM page_log GROUP BY 1),
expected AS (SELECT run_no, hi, unnest(range(lo, hi + 1)) AS page_no FROM bounds),
landed AS (SELECT run_no, page_no, count(DISTINCT position) AS landed_rows FROM filing_arrivals GROUP BY 1, 2),
pages AS (
  SELECT e.run_no, e.page_no::INTEGER AS page_no, e.hi, coalesce(p.log_rows, 0) AS log_rows,
         coalesce(l.landed_rows, 0) AS landed_rows, p.min_n, p.max_n, p.has_next
  FROM expected e LEFT JOIN per_page p USING (run_no, page_no) LEFT JOIN landed l USING (run_no, page_no))
SELECT run_no, page_no, 'missing' AS issue, log_rows, landed_rows FROM pages WHERE log_rows = 0
UNION ALL SELECT run_no, page_no, 'refetched', log_rows, landed_rows FROM pages WHERE log_rows >= 2
UNION ALL SELECT run_no, page_no, 'count_mismatch', log_rows, landed_rows FROM pages
  WHERE log_rows > 0 AND (min_n <> landed_rows OR max_n <> landed_rows)
UNION ALL SELECT run_no, page_no, 'stopped_early', log_rows, landed_rows FROM pages WHERE page_no = hi AND has_next"""

_DICT = """dict AS (
  SELECT topic_key, general_issue_codes AS codes, coalesce(strip_patterns, []) AS strips,
         '(^|[^A-Za-z0-9_])(?i:' || array_to_string(list_transform(list_distinct(list_filter(
             list_transform(keywords, lambda k: lower(trim(k))), lambda k: k <> '')), lambda k: regexp_escape(k)), '|')
         || ')([^A-Za-z0-9_]|$)' AS pat
  FROM topic_dictionary)"""

_MASKED = """list_reduce(list_prepend(a.description, d.strips), lambda acc, p: regexp_replace(acc, '(?i)' || p, ' ', 'g'))"""

_TAGS = f"""{_ACTS}, {_DICT},
tags AS (
  SELECT a.activity_id, a.filing_uuid, d.topic_key FROM acts a, dict d
  WHERE (d.codes IS NULL OR len(d.codes) = 0 OR list_contains(d.codes, a.general_issue_code))
    AND regexp_matches({_MASKED}, d.pat))"""

TAG_TOPICS_SQL = f"WITH {_TAGS} SELECT activity_id, topic_key FROM tags"

TOPIC_COUNTS_SQL = f"""WITH {_TAGS}
SELECT topic_key, count(*) AS activities FROM tags GROUP BY topic_key
UNION ALL SELECT '_total', count(*) FROM tags HAVING count(*) > 0"""

ACTIVITY_TOPIC_LISTS_SQL = f"""WITH {_TAGS}
SELECT activity_id, list_sort(list_distinct(list(topic_key))) AS topics FROM tags GROUP BY activity_id"""

MASK_PHRASES_SQL = f"""WITH {_ACTS}, {_DICT}
SELECT a.activity_id, d.topic_key, {_MASKED} AS masked FROM acts a, dict d WHERE len(d.strips) > 0"""

UNTAGGED_ACTIVITY_CODES_SQL = f"""WITH {_TAGS},
flagged AS (SELECT a.general_issue_code, a.activity_id IN (SELECT activity_id FROM tags) AS is_tagged FROM acts a)
SELECT general_issue_code, count(*) AS activities, count(*) FILTER (WHERE is_tagged) AS tagged,
       count(*) FILTER (WHERE NOT is_tagged) AS untagged,
       count(*) FILTER (WHERE NOT is_tagged) / count(*) AS untagged_share
FROM flagged GROUP BY general_issue_code"""

TOPIC_TREND_SQL = f"""WITH {_TAGS}, {_FILINGS.replace(_LATEST + ",", "", 1)},
hits AS (
  SELECT f.filing_uuid, f.filing_year, f.filing_period, f.client_id FROM acts a
  JOIN filings f ON a.filing_uuid = f.filing_uuid
  JOIN tags t ON t.activity_id = a.activity_id AND t.topic_key = 'semiconductors'
  WHERE f.filing_year IS NOT NULL AND f.filing_period IS NOT NULL),
cal AS (
  SELECT y::INTEGER AS filing_year, unnest(CASE WHEN y < 2008 THEN ['mid_year', 'year_end']
         ELSE ['first_quarter', 'second_quarter', 'third_quarter', 'fourth_quarter'] END) AS filing_period
  FROM range(1999, 2027) t(y)
  UNION SELECT DISTINCT filing_year, filing_period FROM hits),
cov AS (SELECT DISTINCT TRY_CAST(split_part(key, '_', -1) AS INTEGER) AS y FROM ingest_progress
        WHERE starts_with(key, 'backfill_done_') AND value = '1'),
cnt AS (SELECT filing_year, filing_period, count(*) AS a, count(DISTINCT filing_uuid) AS f,
               count(DISTINCT client_id) AS c FROM hits GROUP BY ALL)
SELECT cal.filing_year, cal.filing_period,
       CASE WHEN cov.y IS NOT NULL THEN coalesce(cnt.a, 0) END AS activities,
       CASE WHEN cov.y IS NOT NULL THEN coalesce(cnt.f, 0) END AS filings,
       CASE WHEN cov.y IS NOT NULL THEN coalesce(cnt.c, 0) END AS clients
FROM cal LEFT JOIN cnt USING (filing_year, filing_period) LEFT JOIN cov ON cov.y = cal.filing_year"""

_REG_NAMES = """regs AS (
  SELECT registrant.id AS registrant_id, registrant.name AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY registrant.id ORDER BY run_no DESC, page_no DESC, position DESC) AS rn
    FROM filing_arrivals WHERE registrant.id IS NOT NULL) WHERE rn = 1)"""

FILINGS_SLICE_SQL = f"""WITH {_ACTS}, {_FILINGS.replace(_LATEST + ",", "", 1)}, {_CLIENTS}, {_REG_NAMES},
codes AS (SELECT filing_uuid, list_sort(list_distinct(list(general_issue_code))) AS issue_codes FROM acts GROUP BY 1),
ents AS (SELECT filing_uuid, list_sort(list_distinct(list(e.name))) AS government_entities
         FROM (SELECT filing_uuid, unnest(government_entities) AS e FROM acts) GROUP BY 1),
firsts AS (SELECT c.name_norm, CAST(min(f.dt_posted) AS DATE) AS first_date
           FROM filings f JOIN clients c ON f.client_id = c.client_id WHERE c.name_norm <> '' GROUP BY 1)
SELECT f.filing_uuid, f.filing_type, f.filing_type_display, f.filing_year, f.filing_period, f.filing_period_display,
       f.dt_posted, f.termination_date, f.income, f.expenses, r.name AS registrant_name, f.registrant_id,
       c.name AS client_name, f.client_id, c.state AS client_state, c.country AS client_country, codes.issue_codes,
       coalesce(ents.government_entities, []::VARCHAR[]) AS government_entities,
       coalesce(fs.first_date = CAST(f.dt_posted AS DATE), false) AS is_first_time_org
FROM filings f LEFT JOIN regs r ON f.registrant_id = r.registrant_id LEFT JOIN clients c ON f.client_id = c.client_id
LEFT JOIN codes ON codes.filing_uuid = f.filing_uuid LEFT JOIN ents ON ents.filing_uuid = f.filing_uuid
LEFT JOIN firsts fs ON fs.name_norm = c.name_norm"""

ACTIVITIES_SLICE_SQL = f"""WITH {_TAGS}, {_FILINGS.replace(_LATEST + ",", "", 1)}, {_CLIENTS}, {_REG_NAMES},
lists AS (SELECT activity_id, list_sort(list_distinct(list(topic_key))) AS topics FROM tags GROUP BY 1)
SELECT a.activity_id, a.filing_uuid, a.general_issue_code, a.general_issue_code_display, a.description,
       coalesce(lists.topics, []::VARCHAR[]) AS topics, f.filing_year, f.filing_period, f.filing_period_display,
       f.dt_posted, f.client_id, c.name AS client_name, f.registrant_id, r.name AS registrant_name
FROM acts a JOIN filings f ON a.filing_uuid = f.filing_uuid LEFT JOIN lists ON lists.activity_id = a.activity_id
LEFT JOIN clients c ON f.client_id = c.client_id LEFT JOIN regs r ON f.registrant_id = r.registrant_id"""

_SLICES = f"""{_TAGS}, {_FILINGS.replace(_LATEST + ",", "", 1)}, {_CLIENTS}, {_REG_NAMES},
lists AS (SELECT activity_id, list_sort(list_distinct(list(topic_key))) AS topics FROM tags GROUP BY 1),
aslice AS (
  SELECT a.activity_id, a.filing_uuid, a.general_issue_code, a.description,
         coalesce(lists.topics, []::VARCHAR[]) AS topics, f.filing_year, f.filing_period, f.dt_posted, f.client_id,
         c.name AS client_name, f.registrant_id
  FROM acts a JOIN filings f ON a.filing_uuid = f.filing_uuid LEFT JOIN lists ON lists.activity_id = a.activity_id
  LEFT JOIN clients c ON f.client_id = c.client_id),
firsts AS (SELECT c.name_norm, CAST(min(f.dt_posted) AS DATE) AS first_date
           FROM filings f JOIN clients c ON f.client_id = c.client_id WHERE c.name_norm <> '' GROUP BY 1),
codes AS (SELECT filing_uuid, list_sort(list_distinct(list(general_issue_code))) AS issue_codes FROM acts GROUP BY 1),
fslice AS (
  SELECT f.filing_uuid, f.filing_year, f.filing_period, f.dt_posted, f.income, f.expenses, r.name AS registrant_name,
         f.registrant_id, c.name AS client_name, f.client_id, codes.issue_codes,
         coalesce(fs.first_date = CAST(f.dt_posted AS DATE), false) AS is_first_time_org
  FROM filings f LEFT JOIN regs r ON f.registrant_id = r.registrant_id LEFT JOIN clients c ON f.client_id = c.client_id
  LEFT JOIN codes ON codes.filing_uuid = f.filing_uuid LEFT JOIN firsts fs ON fs.name_norm = c.name_norm),
cov AS (SELECT DISTINCT TRY_CAST(split_part(key, '_', -1) AS INTEGER) AS y FROM ingest_progress
        WHERE starts_with(key, 'backfill_done_') AND value = '1')"""

TOPIC_CLIENTS_SQL = f"""WITH {_SLICES},
g AS (SELECT {_key('client_name')} AS name_key, count(DISTINCT filing_uuid) AS filings, count(*) AS activities,
             count(DISTINCT client_id) AS client_ids
      FROM aslice WHERE list_contains(topics, 'drug_costs') AND client_name IS NOT NULL
        AND {_key('client_name')} <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY filings DESC, name_key) AS INTEGER) AS rank, name_key, filings, activities, client_ids
FROM g ORDER BY filings DESC, name_key LIMIT 20"""

BROWSE_FILINGS_SQL = f"""WITH {_SLICES},
rel AS (SELECT coalesce(len(l) > 0 AND list_max(l) - list_min(l) + 1 = len(l) AND list_min(l) <= 2013, false) AS ok
        FROM (SELECT list(y) FILTER (WHERE y IS NOT NULL) AS l FROM cov))
SELECT filing_uuid, dt_posted, filing_year, filing_period, registrant_name, client_name, income, expenses,
       coalesce(is_first_time_org AND (SELECT ok FROM rel), false) AS first_time_badge
FROM fslice
WHERE filing_year BETWEEN 2015 AND 2024 AND coalesce(list_contains(issue_codes, 'TRF'), false)
  AND (income >= 50000 OR expenses >= 50000)
ORDER BY dt_posted DESC NULLS LAST, filing_uuid LIMIT 100"""

SEARCH_TREND_SQL = f"""WITH {_SLICES},
hits AS (
  SELECT a.filing_uuid, f.filing_year, f.client_id FROM acts a JOIN filings f ON a.filing_uuid = f.filing_uuid
  WHERE ((coalesce(a.general_issue_code = 'TRF', false)
          AND regexp_matches(coalesce(a.description, ''), '{_KW.format(alts="steel")}')
          AND NOT regexp_matches(coalesce(a.description, ''), '{_KW.format(alts="aluminum")}'))
         OR regexp_matches(coalesce(a.description, ''), '{_KW.format(alts="forest management")}'))
    AND f.filing_year IS NOT NULL),
cnt AS (SELECT filing_year, count(*) AS a, count(DISTINCT filing_uuid) AS f, count(DISTINCT client_id) AS c
        FROM hits GROUP BY 1)
SELECT t.y::INTEGER AS filing_year,
       CASE WHEN cov.y IS NOT NULL THEN coalesce(cnt.a, 0) END AS activities,
       CASE WHEN cov.y IS NOT NULL THEN coalesce(cnt.f, 0) END AS filings,
       CASE WHEN cov.y IS NOT NULL THEN coalesce(cnt.c, 0) END AS clients
FROM range(1999, 2027) t(y) LEFT JOIN cnt ON cnt.filing_year = t.y LEFT JOIN cov ON cov.y = t.y"""

REPORTED_AMOUNTS_BY_CLIENT_YEAR_SQL = f"""WITH {_SLICES}
SELECT {_key('client_name')} AS name_key, filing_year, count(*) AS filings,
       CAST(sum(CAST(income AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS income,
       CAST(sum(CAST(expenses AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS expenses
FROM fslice WHERE client_name IS NOT NULL AND {_key('client_name')} <> '' AND filing_year IS NOT NULL GROUP BY 1, 2"""

ORGS_WITH_SEVERAL_FIRMS_SQL = f"""WITH {_SLICES}
SELECT {_key('client_name')} AS name_key, filing_year, count(DISTINCT registrant_id) AS firms,
       list_sort(list_distinct(list(registrant_id))) AS registrant_ids, count(*) AS filings
FROM fslice WHERE registrant_id IS NOT NULL AND filing_year IS NOT NULL AND client_name IS NOT NULL
  AND {_key('client_name')} <> '' GROUP BY 1, 2 HAVING count(DISTINCT registrant_id) >= 2"""

ISSUE_CODE_TREND_SQL = f"""WITH {_SLICES}
SELECT nullif(upper(trim(general_issue_code)), '') AS code, filing_year, count(*) AS activities,
       count(DISTINCT filing_uuid) AS filings, count(DISTINCT client_id) AS clients
FROM aslice WHERE filing_year IS NOT NULL GROUP BY 1, 2"""

NEW_ORGS_BY_YEAR_SQL = f"""WITH {_SLICES},
orgs AS (SELECT year(first_date) AS year, count(*) AS new_orgs FROM firsts WHERE first_date IS NOT NULL GROUP BY 1),
flagged AS (SELECT year(dt_posted) AS year, count(*) AS n FROM fslice WHERE is_first_time_org GROUP BY 1)
SELECT CAST(orgs.year AS INTEGER) AS year, new_orgs, coalesce(n, 0) AS first_time_filings
FROM orgs LEFT JOIN flagged USING (year)"""

TOPIC_COOCCURRENCE_SQL = f"""WITH {_TAGS},
sizes AS (SELECT topic_key, count(*) AS n FROM tags GROUP BY 1),
pairs AS (SELECT a.topic_key AS topic_a, b.topic_key AS topic_b, a.activity_id, a.filing_uuid
          FROM tags a JOIN tags b ON a.activity_id = b.activity_id AND a.topic_key < b.topic_key)
SELECT topic_a, topic_b, count(DISTINCT activity_id) AS activities, count(DISTINCT filing_uuid) AS filings,
       count(DISTINCT activity_id) / (sa.n + sb.n - count(DISTINCT activity_id)) AS jaccard
FROM pairs JOIN sizes sa ON sa.topic_key = topic_a JOIN sizes sb ON sb.topic_key = topic_b
GROUP BY topic_a, topic_b, sa.n, sb.n"""

ENTITY_TOPIC_YEAR_SQL = f"""WITH {_SLICES},
ents AS (SELECT DISTINCT activity_id, e.name AS entity_name
         FROM (SELECT activity_id, unnest(government_entities) AS e FROM acts) WHERE e.name IS NOT NULL)
SELECT t.topic_key, ents.entity_name, s.filing_year, count(DISTINCT t.activity_id) AS activities,
       count(DISTINCT s.filing_uuid) AS filings
FROM tags t JOIN ents ON ents.activity_id = t.activity_id JOIN aslice s ON s.activity_id = t.activity_id
WHERE s.filing_year IS NOT NULL GROUP BY 1, 2, 3"""

REGISTRANT_PORTFOLIO_SQL = f"""WITH {_SLICES},
base AS (SELECT registrant_id, count(*) AS filings,
                count(DISTINCT CASE WHEN client_name IS NOT NULL AND {_key('client_name')} <> '' THEN {_key('client_name')} END)
                  AS organizations, min(filing_year) AS first_year, max(filing_year) AS last_year
         FROM fslice WHERE registrant_id IS NOT NULL GROUP BY 1),
tagged AS (SELECT registrant_id, count(*) AS n FROM aslice WHERE len(topics) > 0 GROUP BY 1)
SELECT base.*, coalesce(tagged.n, 0) AS topic_activities FROM base LEFT JOIN tagged USING (registrant_id)"""

TOPIC_TREND_YEARLY_SQL = f"""WITH {_SLICES},
grid AS (SELECT topic_key, y::INTEGER AS filing_year FROM (SELECT DISTINCT topic_key FROM topic_dictionary), range(1999, 2027) t(y)),
hits AS (SELECT t.topic_key, s.filing_year, s.filing_uuid, s.client_id
         FROM aslice s, (SELECT DISTINCT topic_key FROM topic_dictionary) t WHERE list_contains(s.topics, t.topic_key)),
cnt AS (SELECT topic_key, filing_year, count(*) AS a, count(DISTINCT filing_uuid) AS f, count(DISTINCT client_id) AS c
        FROM hits GROUP BY 1, 2),
totals AS (SELECT filing_year, count(*) AS n FROM aslice GROUP BY 1)
SELECT grid.topic_key, grid.filing_year,
       CASE WHEN cov.y IS NOT NULL THEN coalesce(cnt.a, 0) END AS activities,
       CASE WHEN cov.y IS NOT NULL THEN coalesce(cnt.f, 0) END AS filings,
       CASE WHEN cov.y IS NOT NULL THEN coalesce(cnt.c, 0) END AS clients,
       CASE WHEN cov.y IS NOT NULL AND totals.n > 0 THEN coalesce(cnt.a, 0) / totals.n END AS share
FROM grid LEFT JOIN cnt USING (topic_key, filing_year) LEFT JOIN totals USING (filing_year)
LEFT JOIN cov ON cov.y = grid.filing_year"""

TOPIC_LOBBYISTS_SQL = f"""WITH {_TAGS},
bridge AS (SELECT activity_id, l.lobbyist.id AS lobbyist_id, l.covered_position AS covered_position
           FROM (SELECT activity_id, unnest(lobbyists) AS l FROM acts) WHERE l.lobbyist.id IS NOT NULL),
per AS (SELECT t.topic_key, b.lobbyist_id, count(DISTINCT t.activity_id) AS activities,
               bool_or(trim(b.covered_position) <> '' AND upper(trim(b.covered_position)) <> 'N/A') AS former
        FROM tags t JOIN bridge b ON b.activity_id = t.activity_id GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY topic_key ORDER BY activities DESC, lobbyist_id) AS INTEGER) AS rank
           FROM per),
people AS ({EXTRACT_LOBBYISTS_SQL})
SELECT r.topic_key, r.rank, r.lobbyist_id, p.last_name, p.first_name, r.activities, coalesce(r.former, false) AS former_official
FROM ranked r LEFT JOIN people p ON p.lobbyist_id = r.lobbyist_id WHERE r.rank <= 10"""

STALE_CLIENT_SURROGATES_SQL = f"""WITH {_FILINGS}, {_CLIENTS},
real AS (SELECT name_norm, list_sort(list(client_id)) AS real_ids FROM clients WHERE client_id > 0 AND name_norm <> ''
         GROUP BY 1),
pointing AS (SELECT client_id, count(*) AS n FROM filings WHERE client_id < 0 GROUP BY 1)
SELECT c.client_id AS surrogate_id, c.name_norm, real.real_ids, coalesce(pointing.n, 0) AS filings_pointing
FROM clients c JOIN real USING (name_norm) LEFT JOIN pointing ON pointing.client_id = c.client_id
WHERE c.client_id < 0 AND c.name_norm <> ''"""

REGISTRANT_HOUSE_ID_CONFLICTS_SQL = f"""WITH rows AS (
  SELECT registrant.id AS registrant_id, {_int_id('registrant.house_registrant_id')} AS house_id, run_no, page_no, position
  FROM filing_arrivals WHERE registrant.id IS NOT NULL),
kept AS (SELECT registrant_id, arg_min_null(house_id, (run_no, page_no, -position)) AS kept_house_id FROM rows GROUP BY 1),
per AS (SELECT registrant_id, list_sort(list_distinct(list(house_id) FILTER (WHERE house_id IS NOT NULL))) AS house_ids,
               count(DISTINCT (run_no, page_no, position)) AS arrivals FROM rows GROUP BY 1)
SELECT per.registrant_id, kept.kept_house_id, per.house_ids, per.arrivals
FROM per JOIN kept USING (registrant_id) WHERE len(per.house_ids) >= 2"""

_BACKFILL_FILINGS = _FILINGS.replace("FROM filing_arrivals WHERE", "FROM bf WHERE").replace("latest AS", "latest_bf AS").replace(
    "FROM latest)", "FROM latest_bf)").replace("filings AS", "stored AS")
_INCREMENTAL_FILINGS = _FILINGS.replace("FROM filing_arrivals WHERE", "FROM inc WHERE").replace("latest AS", "latest_inc AS").replace(
    "FROM latest)", "FROM latest_inc)").replace("filings AS", "batch AS")

UPSERT_FILINGS_SQL = f"""WITH bf AS (SELECT * FROM filing_arrivals WHERE run_no IN (SELECT run_no FROM page_log WHERE run_kind = 'backfill')),
inc AS (SELECT * FROM filing_arrivals WHERE run_no IN (SELECT run_no FROM page_log WHERE run_kind = 'incremental')),
{_BACKFILL_FILINGS}, {_INCREMENTAL_FILINGS},
merged AS (SELECT * FROM batch UNION ALL SELECT * FROM stored WHERE filing_uuid NOT IN (SELECT filing_uuid FROM batch))
SELECT filing_uuid, filing_type, filing_year, filing_period, dt_posted, termination_date, income, expenses, registrant_id,
       client_id FROM merged"""

UPSERT_REGISTRANTS_SQL = f"""WITH rows AS (
  SELECT registrant.id AS registrant_id, {_int_id('registrant.house_registrant_id')} AS house_id, run_no, page_no, position,
         registrant.name AS name, registrant.city AS city, registrant.state AS state,
         {_clock('registrant.dt_updated')} AS dt_updated
  FROM filing_arrivals WHERE registrant.id IS NOT NULL)
SELECT registrant_id, arg_min_null(house_id, (run_no, page_no, -position)) AS house_registrant_id,
       arg_max_null(name, (run_no, page_no, position)) AS name, {_key('arg_max_null(name, (run_no, page_no, position))')} AS name_norm,
       arg_max_null(city, (run_no, page_no, position)) AS city, arg_max_null(state, (run_no, page_no, position)) AS state,
       arg_max_null(dt_updated, (run_no, page_no, position)) AS dt_updated
FROM rows GROUP BY registrant_id"""

STREAM_INGEST_FILINGS_SQL = f"""WITH {_FILINGS}
SELECT filing_uuid, dt_posted, income, expenses, registrant_id, client_id FROM filings"""

STREAM_TOPIC_COUNTS_SQL = TOPIC_COUNTS_SQL

STREAM_FIRST_SEEN_SQL = ORG_FIRST_SEEN_SQL

_KINDS = """bf AS (SELECT * FROM filing_arrivals WHERE run_no IN (SELECT run_no FROM page_log WHERE run_kind = 'backfill')),
inc AS (SELECT * FROM filing_arrivals WHERE run_no IN (SELECT run_no FROM page_log WHERE run_kind = 'incremental'))"""

UPSERT_CLIENTS_SQL = f"""WITH {_KINDS},
{_CLIENTS.replace("FROM filing_arrivals", "FROM bf").replace("clients AS", "stored AS", 1)},
{_CLIENTS.replace("FROM filing_arrivals", "FROM inc").replace("clients AS", "batch AS", 1)},
merged AS (SELECT * FROM batch UNION ALL SELECT * FROM stored WHERE client_id NOT IN (SELECT client_id FROM batch))
SELECT client_id, name, name_norm, state, country, client_government_entity, effective_date FROM merged"""

UPSERT_LOBBYISTS_SQL = f"""WITH {_KINDS},
stored AS ({EXTRACT_LOBBYISTS_SQL.replace("FROM filing_arrivals", "FROM bf")}),
batch AS ({EXTRACT_LOBBYISTS_SQL.replace("FROM filing_arrivals", "FROM inc")}),
merged AS (SELECT * FROM batch UNION ALL SELECT * FROM stored WHERE lobbyist_id NOT IN (SELECT lobbyist_id FROM batch))
SELECT lobbyist_id, first_name, last_name, name_norm FROM merged"""

INGEST_SINCE_SQL = f"""WITH {_KINDS.replace("run_kind = 'incremental'))", "run_kind = 'incremental')" + chr(10) + "  AND " + _clock('dt_posted') + " >= TIMESTAMP '2026-12-01 00:00:00')")},
{_BACKFILL_FILINGS}, {_INCREMENTAL_FILINGS},
merged AS (SELECT * FROM batch UNION ALL SELECT * FROM stored WHERE filing_uuid NOT IN (SELECT filing_uuid FROM batch))
SELECT filing_uuid, filing_type, filing_year, filing_period, dt_posted, income, expenses, registrant_id, client_id
FROM merged"""

INGEST_BACKFILL_SQL = f"""WITH done AS (
  SELECT DISTINCT TRY_CAST(split_part(key, '_', -1) AS INTEGER) AS y FROM ingest_progress
  WHERE starts_with(key, 'backfill_done_') AND value = '1'),
runs AS (SELECT DISTINCT run_no FROM page_log WHERE run_kind = 'backfill' AND filing_year BETWEEN 1999 AND 2026
         AND filing_year NOT IN (SELECT y FROM done WHERE y IS NOT NULL)),
bf AS (SELECT * FROM filing_arrivals WHERE run_no IN (SELECT run_no FROM runs)),
{_BACKFILL_FILINGS}
SELECT * FROM stored"""

CLIENT_CHANGE_HISTORY_SQL = f"""WITH rows AS (
  SELECT DISTINCT {_client_id('client.id', 'client.name')} AS client_id, run_no, page_no, position,
         client.client_government_entity AS client_government_entity, client.country AS country,
         client.general_description AS general_description, client.name AS name, client.state AS state
  FROM filing_arrivals WHERE client IS NOT NULL),
w AS (
  SELECT *, lag(struct_pack(client_government_entity, country, general_description, name, state))
              OVER (PARTITION BY client_id ORDER BY run_no, page_no, position) AS p,
         row_number() OVER (PARTITION BY client_id ORDER BY run_no, page_no, position) AS rn
  FROM rows WHERE client_id IS NOT NULL),
d AS (
  SELECT *, list_filter([
      CASE WHEN p.client_government_entity IS DISTINCT FROM client_government_entity THEN 'client_government_entity' END,
      CASE WHEN p.country IS DISTINCT FROM country THEN 'country' END,
      CASE WHEN p.general_description IS DISTINCT FROM general_description THEN 'general_description' END,
      CASE WHEN p.name IS DISTINCT FROM name THEN 'name' END,
      CASE WHEN p.state IS DISTINCT FROM state THEN 'state' END], lambda x: x IS NOT NULL) AS diffs
  FROM w)
SELECT client_id, run_no, page_no, position, name, state, country,
       CASE WHEN rn = 1 THEN []::VARCHAR[] ELSE diffs END AS changed
FROM d WHERE rn = 1 OR len(diffs) > 0"""

_CONTENT = """struct_pack(filing_uuid, filing_type, filing_type_display, filing_year, filing_period, filing_period_display,
  filing_document_url, dt_posted, termination_date, income, expenses, expenses_method, posted_by_name, registrant,
  client, lobbying_activities)"""

LATEST_FILING_VERSIONS_SQL = f"""WITH places AS (
  SELECT DISTINCT filing_uuid, run_no, page_no, position, {_CONTENT} AS content FROM filing_arrivals
  WHERE filing_uuid IS NOT NULL AND regexp_matches(filing_uuid, '\\S')),
w AS (SELECT *, lag(content) OVER (PARTITION BY filing_uuid ORDER BY run_no, page_no, position) AS prev,
             row_number() OVER (PARTITION BY filing_uuid ORDER BY run_no DESC, page_no DESC, position DESC) AS rk
      FROM places),
stats AS (SELECT filing_uuid, count(DISTINCT (run_no, page_no, position)) AS arrivals, count(DISTINCT content) AS versions
          FROM places GROUP BY 1)
SELECT s.filing_uuid, s.arrivals, s.versions, w.run_no AS latest_run_no, w.page_no AS latest_page_no,
       w.position AS latest_position, coalesce(w.prev IS DISTINCT FROM w.content AND w.prev IS NOT NULL, false) AS latest_changed
FROM stats s JOIN w ON w.filing_uuid = s.filing_uuid AND w.rk = 1"""

TOPIC_DRILLDOWN_SQL = f"""WITH {_SLICES},
top AS (SELECT {_key('client_name')} AS name_key, count(DISTINCT filing_uuid) AS filings FROM aslice
        WHERE list_contains(topics, 'drug_costs') AND client_name IS NOT NULL AND {_key('client_name')} <> ''
        GROUP BY 1 ORDER BY filings DESC, name_key LIMIT 1)
SELECT activity_id, filing_uuid, filing_year, filing_period, dt_posted, client_name, general_issue_code, description
FROM aslice WHERE list_contains(topics, 'drug_costs') AND {_key('client_name')} IN (SELECT name_key FROM top)
ORDER BY dt_posted DESC NULLS LAST, activity_id"""

_EDITED = """edited AS (
  SELECT topic_key, label,
         CASE WHEN topic_key = 'semiconductors' THEN list_filter(keywords, lambda k: lower(trim(k)) <> 'fab')
              ELSE keywords END AS keywords,
         general_issue_codes,
         CASE WHEN topic_key = 'ports' THEN []::VARCHAR[] ELSE strip_patterns END AS strip_patterns
  FROM topic_dictionary)"""

_TAG_WHERE = f"""(d.codes IS NULL OR len(d.codes) = 0 OR list_contains(d.codes, a.general_issue_code))
    AND regexp_matches({_MASKED}, d.pat)"""

RETAG_AFTER_DICTIONARY_CHANGE_SQL = f"""WITH {_ACTS}, {_DICT}, {_EDITED},
{_DICT.replace("FROM topic_dictionary", "FROM edited").replace("dict AS", "dict2 AS", 1)},
t1 AS (SELECT a.activity_id, d.topic_key FROM acts a, dict d WHERE {_TAG_WHERE}),
t2 AS (SELECT a.activity_id, d.topic_key FROM acts a, dict2 d WHERE {_TAG_WHERE})
SELECT activity_id, topic_key, 'added' AS change FROM (SELECT * FROM t2 EXCEPT SELECT * FROM t1)
UNION ALL SELECT activity_id, topic_key, 'removed' FROM (SELECT * FROM t1 EXCEPT SELECT * FROM t2)"""

TOPIC_KEYWORD_HITS_SQL = f"""WITH {_TAGS},
kw AS (SELECT topic_key, unnest(list_distinct(list_filter(list_transform(keywords, lambda k: lower(trim(k))),
                                                          lambda k: k <> ''))) AS keyword FROM topic_dictionary),
m AS (SELECT t.topic_key, t.activity_id, kw.keyword,
             regexp_matches({_MASKED}, '(^|[^A-Za-z0-9_])(?i:' || regexp_escape(kw.keyword) || ')([^A-Za-z0-9_]|$)') AS hit
      FROM tags t JOIN acts a ON a.activity_id = t.activity_id JOIN dict d ON d.topic_key = t.topic_key
      JOIN kw ON kw.topic_key = t.topic_key),
n AS (SELECT topic_key, activity_id, count(*) FILTER (WHERE hit) AS nh FROM m GROUP BY 1, 2),
agg AS (SELECT m.topic_key, m.keyword, count(*) FILTER (WHERE m.hit) AS hits,
               count(*) FILTER (WHERE m.hit AND n.nh = 1) AS sole_hits
        FROM m JOIN n USING (topic_key, activity_id) GROUP BY 1, 2)
SELECT kw.topic_key, kw.keyword, coalesce(agg.hits, 0) AS hits, coalesce(agg.sole_hits, 0) AS sole_hits
FROM kw LEFT JOIN agg USING (topic_key, keyword)"""

CLIENTS_FOLLOWING_LOBBYISTS_SQL = f"""WITH {_SLICES},
served AS (SELECT activity_id, {_key('client_name')} AS name_key, registrant_id, filing_year FROM aslice
           WHERE registrant_id IS NOT NULL AND filing_year IS NOT NULL AND client_name IS NOT NULL AND {_key('client_name')} <> ''),
firms AS (SELECT name_key, registrant_id, min(filing_year) AS hired_year, max(filing_year) AS last_year FROM served GROUP BY 1, 2),
people AS (SELECT DISTINCT b.l.lobbyist.id AS lobbyist_id, s.name_key, s.registrant_id, s.filing_year
           FROM served s JOIN (SELECT activity_id, unnest(lobbyists) AS l FROM acts) b USING (activity_id) WHERE b.l.lobbyist.id IS NOT NULL),
moves AS (SELECT p.lobbyist_id, p.name_key, p.registrant_id, f.hired_year, o.registrant_id AS other, o.filing_year AS other_year
          FROM people p JOIN firms f ON f.name_key = p.name_key AND f.registrant_id = p.registrant_id AND f.hired_year = p.filing_year
          JOIN people o ON o.lobbyist_id = p.lobbyist_id AND o.name_key = p.name_key AND o.registrant_id <> p.registrant_id
                       AND o.filing_year < f.hired_year),
nearest AS (SELECT * FROM moves QUALIFY row_number() OVER (PARTITION BY lobbyist_id, name_key, registrant_id ORDER BY other_year DESC, other) = 1)
SELECT m.lobbyist_id, m.name_key, m.registrant_id, m.hired_year, m.other AS previous_registrant_id, f.last_year AS previous_last_year
FROM nearest m JOIN firms f ON f.name_key = m.name_key AND f.registrant_id = m.other"""

EMERGING_TERMS_SQL = f"""WITH {_SLICES},
texts AS (SELECT filing_year, {_key('client_name')} AS name_key,
                 list_filter(regexp_extract_all(lower(description), '\\p{{L}}+'), lambda w: length(w) > 1) AS words
          FROM aslice WHERE filing_year IS NOT NULL AND description IS NOT NULL AND client_name IS NOT NULL AND {_key('client_name')} <> ''),
used AS (SELECT filing_year, name_key, unnest(words) AS term FROM texts UNION
         SELECT filing_year, name_key, unnest(list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) FROM texts),
orgs AS (SELECT filing_year, count(DISTINCT name_key) AS n FROM texts GROUP BY 1),
counts AS (SELECT filing_year, term, count(*) AS n FROM used GROUP BY 1, 2),
covered AS (SELECT unnest(years_covered) AS year FROM ({YEAR_COVERAGE_SQL})),
sums AS (SELECT c.filing_year, c.term, c.n AS a, coalesce(b.n, 0) AS c, o.n AS n, p.n AS m
         FROM counts c JOIN covered ON covered.year = c.filing_year JOIN orgs o ON o.filing_year = c.filing_year
         JOIN orgs p ON p.filing_year = c.filing_year - 1 LEFT JOIN counts b ON b.filing_year = c.filing_year - 1 AND b.term = c.term),
scores AS (SELECT *, round((a / n - c / m) / sqrt((a + c) / (n + m) * (1 - (a + c) / (n + m)) * (1 / n + 1 / m)), 6) AS score
           FROM sums WHERE a * m > c * n),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY filing_year ORDER BY score DESC, term) AS INTEGER) AS rank FROM scores WHERE score > 0)
SELECT filing_year, rank, term, a AS organizations, c AS previous, score,
       coalesce((SELECT list_sort(list(DISTINCT topic_key)) FROM (SELECT topic_key, unnest(keywords) AS k FROM topic_dictionary)
                 WHERE lower(trim(k)) = term), []) AS topics
FROM ranked WHERE rank <= 50"""

REFERENCE_SQL = {
    "extract_filings": EXTRACT_FILINGS_SQL,
    "extract_activities": EXTRACT_ACTIVITIES_SQL,
    "extract_activity_entities": EXTRACT_ACTIVITY_ENTITIES_SQL,
    "extract_activity_lobbyists": EXTRACT_ACTIVITY_LOBBYISTS_SQL,
    "extract_lobbyists": EXTRACT_LOBBYISTS_SQL,
    "extract_registrants": EXTRACT_REGISTRANTS_SQL,
    "extract_clients": EXTRACT_CLIENTS_SQL,
    "client_name_keys": CLIENT_NAME_KEYS_SQL,
    "resolve_client_ids": RESOLVE_CLIENT_IDS_SQL,
    "read_landed_filings": READ_LANDED_FILINGS_SQL,
    "filing_issue_codes": FILING_ISSUE_CODES_SQL,
    "filing_entities": FILING_ENTITIES_SQL,
    "org_first_seen": ORG_FIRST_SEEN_SQL,
    "flag_first_time": FLAG_FIRST_TIME_SQL,
    "year_coverage": YEAR_COVERAGE_SQL,
    "match_keywords": MATCH_KEYWORDS_SQL,
    "search_activities": SEARCH_ACTIVITIES_SQL,
    "resume_backfill_plan": RESUME_BACKFILL_PLAN_SQL,
    "record_backfill_progress": RECORD_BACKFILL_PROGRESS_SQL,
    "validate_arrivals": VALIDATE_ARRIVALS_SQL,
    "page_log_audit": PAGE_LOG_AUDIT_SQL,
    "tag_topics": TAG_TOPICS_SQL,
    "topic_counts": TOPIC_COUNTS_SQL,
    "activity_topic_lists": ACTIVITY_TOPIC_LISTS_SQL,
    "mask_phrases": MASK_PHRASES_SQL,
    "untagged_activity_codes": UNTAGGED_ACTIVITY_CODES_SQL,
    "topic_trend": TOPIC_TREND_SQL,
    "filings_slice": FILINGS_SLICE_SQL,
    "activities_slice": ACTIVITIES_SLICE_SQL,
    "topic_clients": TOPIC_CLIENTS_SQL,
    "browse_filings": BROWSE_FILINGS_SQL,
    "search_trend": SEARCH_TREND_SQL,
    "reported_amounts_by_client_year": REPORTED_AMOUNTS_BY_CLIENT_YEAR_SQL,
    "orgs_with_several_firms": ORGS_WITH_SEVERAL_FIRMS_SQL,
    "issue_code_trend": ISSUE_CODE_TREND_SQL,
    "new_orgs_by_year": NEW_ORGS_BY_YEAR_SQL,
    "topic_cooccurrence": TOPIC_COOCCURRENCE_SQL,
    "entity_topic_year": ENTITY_TOPIC_YEAR_SQL,
    "registrant_portfolio": REGISTRANT_PORTFOLIO_SQL,
    "topic_trend_yearly": TOPIC_TREND_YEARLY_SQL,
    "topic_lobbyists": TOPIC_LOBBYISTS_SQL,
    "stale_client_surrogates": STALE_CLIENT_SURROGATES_SQL,
    "registrant_house_id_conflicts": REGISTRANT_HOUSE_ID_CONFLICTS_SQL,
    "upsert_filings": UPSERT_FILINGS_SQL,
    "upsert_registrants": UPSERT_REGISTRANTS_SQL,
    "stream_ingest_filings": STREAM_INGEST_FILINGS_SQL,
    "stream_topic_counts": STREAM_TOPIC_COUNTS_SQL,
    "stream_first_seen": STREAM_FIRST_SEEN_SQL,
    "upsert_clients": UPSERT_CLIENTS_SQL,
    "upsert_lobbyists": UPSERT_LOBBYISTS_SQL,
    "ingest_since": INGEST_SINCE_SQL,
    "ingest_backfill": INGEST_BACKFILL_SQL,
    "client_change_history": CLIENT_CHANGE_HISTORY_SQL,
    "latest_filing_versions": LATEST_FILING_VERSIONS_SQL,
    "topic_drilldown": TOPIC_DRILLDOWN_SQL,
    "retag_after_dictionary_change": RETAG_AFTER_DICTIONARY_CHANGE_SQL,
    "topic_keyword_hits": TOPIC_KEYWORD_HITS_SQL,
    "clients_following_lobbyists": CLIENTS_FOLLOWING_LOBBYISTS_SQL,
    "emerging_terms": EMERGING_TERMS_SQL,
}
