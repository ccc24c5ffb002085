"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant is one self-contained statement over the landed tables, which
must be registered as views under their own names (race_feed, calendar_feed,
roster_feed, pick_sheets, scoring).  The statements restate each query's
rules directly, with ordinary window functions and no attention to scale, so
they serve as an independent check of the Spark plans in the tests.

The statements share common table expressions, built below from small
helpers; the constants at the bottom are the statements themselves.
"""

from __future__ import annotations


def _whole(text: str) -> str:
    """Integer of text that is a whole number, else NULL (a plain cast would round '12.5')."""
    return (f"CASE WHEN regexp_full_match(trim({text}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({text}) AS INTEGER) END")


def _iso_date(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(TRY_STRPTIME({text}, '%Y-%m-%d') AS DATE) END")


def _utc_instant(date: str, time: str) -> str:
    clock = f"regexp_replace({time}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '')"
    return (f"CASE WHEN regexp_full_match({date}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND regexp_full_match({clock}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_CAST({date} || ' ' || {clock} AS TIMESTAMP) END")


def _eastern(ts: str) -> str:
    return f"timezone('America/New_York', timezone('UTC', {ts}))"


_FIELDS_PRESENT = ("json_extract_string(e, '$.Driver.driverId') IS NOT NULL "
                   "AND json_extract_string(e, '$.Driver.givenName') IS NOT NULL "
                   "AND json_extract_string(e, '$.Driver.familyName') IS NOT NULL "
                   "AND json_extract_string(e, '$.Constructor.constructorId') IS NOT NULL "
                   "AND json_extract_string(e, '$.Constructor.name') IS NOT NULL")

_WHOLE_VALUES = (_whole("json_extract_string(e, '$.position')") + " IS NOT NULL AND "
                 + _whole("json_extract_string(e, '$.grid')") + " IS NOT NULL AND "
                 + _whole("json_extract_string(e, '$.points')") + " IS NOT NULL AND "
                 + "(CASE WHEN json_type(e, '$.FastestLap') = 'OBJECT' "
                 + "AND json_extract_string(e, '$.FastestLap.rank') IS NOT NULL THEN "
                 + _whole("json_extract_string(e, '$.FastestLap.rank')") + " IS NOT NULL ELSE TRUE END)")

def _headers_cte(source: str = "race_feed", prefix: str = "") -> str:
    """Parsed header and first failing check of every response in ``source``.

    ``prefix`` renames the CTEs so two header sets can live in one statement.
    """
    x = prefix
    return f"""
{x}parsed AS (
    SELECT doc_id, kind, fetched_at, requested_round, http_status, season AS folder_season,
           CASE WHEN json_valid(payload) THEN payload::JSON END AS j
    FROM {source}
),
{x}raced AS (
    SELECT *, json_extract(j, '$.MRData.RaceTable.Races') AS races,
           json_extract(j, '$.MRData.RaceTable.Races[0]') AS r0
    FROM {x}parsed
),
{x}fields AS (
    SELECT *,
        {_whole("json_extract_string(r0, '$.season')")} AS season,
        {_whole("json_extract_string(j, '$.MRData.RaceTable.round')")} AS round_number,
        json_extract_string(r0, '$.raceName') AS race_name,
        {_iso_date("json_extract_string(r0, '$.date')")} AS race_date,
        json_extract_string(r0, '$.date') AS race_date_text,
        json_extract_string(r0, '$.time') AS race_time_text,
        CASE WHEN json_type(races) = 'ARRAY' THEN json_array_length(races) ELSE 0 END AS n_races,
        CASE kind WHEN 'results' THEN json_extract(r0, '$.Results')
                  WHEN 'sprint' THEN json_extract(r0, '$.SprintResults') END AS ents
    FROM {x}raced
),
{x}checked AS (
    SELECT *,
        CASE WHEN json_type(ents) = 'ARRAY' THEN json_array_length(ents) ELSE 0 END AS n_ents,
        CASE WHEN json_type(ents) = 'ARRAY' THEN json_extract(ents, '$[*]') END AS elist
    FROM {x}fields
),
{x}headers AS (
    SELECT doc_id, kind, fetched_at, requested_round, http_status, folder_season, season, round_number,
        race_name, race_date, race_date_text, race_time_text,
        CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http'
             WHEN j IS NULL THEN 'json'
             WHEN n_races <= 0 THEN 'no race'
             WHEN season IS NULL OR round_number IS NULL OR race_name IS NULL OR race_date IS NULL THEN 'header'
             WHEN n_ents <= 0 THEN 'no entries'
             WHEN NOT list_bool_and(list_transform(elist, lambda e: {_FIELDS_PRESENT})) THEN 'missing field'
             WHEN NOT list_bool_and(list_transform(elist, lambda e: {_WHOLE_VALUES})) THEN 'not integer'
        END AS reason
    FROM {x}checked
)"""


HEADERS_CTE = _headers_cte()


def _chosen_cte(name: str, where: str, headers: str = "headers") -> str:
    """Earliest valid response per (kind, season, round_number) among headers matching ``where``."""
    return f"""
{name}_keyed AS (
    SELECT * FROM {headers} WHERE season IS NOT NULL AND round_number IS NOT NULL AND ({where})
),
{name}_groups AS (
    SELECT kind, season, round_number, count(*) AS documents,
           count(*) FILTER (WHERE reason IS NULL) AS valid_documents
    FROM {name}_keyed GROUP BY kind, season, round_number
),
{name}_first AS (
    SELECT * FROM (
        SELECT kind, season, round_number, doc_id, fetched_at, race_name, race_date,
               row_number() OVER (PARTITION BY kind, season, round_number ORDER BY fetched_at, doc_id) AS rn
        FROM {name}_keyed WHERE reason IS NULL) WHERE rn = 1
),
{name} AS (
    SELECT g.kind, g.season, g.round_number, f.doc_id, f.fetched_at, g.documents, g.valid_documents,
           f.race_name, f.race_date
    FROM {name}_groups g JOIN {name}_first f USING (kind, season, round_number)
)"""


def _flatten_cte(name: str, docs: str, kind: str, grid_remap: str = "") -> str:
    """Typed rows of every entry of the first race of the responses in ``docs`` (doc_id, season, ...)."""
    key = "Results" if kind == "results" else "SprintResults"
    grid = _whole("json_extract_string(e, '$.grid')")
    if grid_remap:
        grid = f"CASE WHEN {grid} = 0 THEN {grid_remap} ELSE {grid} END"
    return f"""
{name}_entries AS (
    SELECT d.season, d.round_number, d.race_name, d.race_date,
           unnest(json_extract(p.j, '$.MRData.RaceTable.Races[0].{key}[*]')) AS e
    FROM {docs} d JOIN parsed p USING (doc_id)
),
{name} AS (
    SELECT race_name, race_date, season AS race_year, round_number,
        {_whole("json_extract_string(e, '$.position')")} AS position,
        {_whole("json_extract_string(e, '$.points')")} AS points,
        CASE WHEN json_type(e, '$.FastestLap') = 'OBJECT'
             THEN {_whole("json_extract_string(e, '$.FastestLap.rank')")} END AS fastest_lap_rank,
        json_extract_string(e, '$.Driver.givenName') || ' ' || json_extract_string(e, '$.Driver.familyName') AS driver,
        json_extract_string(e, '$.Driver.driverId') AS driver_id,
        json_extract_string(e, '$.Constructor.name') AS constructor,
        json_extract_string(e, '$.Constructor.constructorId') AS constructor_id,
        {grid} AS grid,
        json_extract_string(e, '$.status') AS status,
        season
    FROM {name}_entries
)"""


_SESSIONS = [("FirstPractice", "first_practice"), ("SecondPractice", "second_practice"),
             ("ThirdPractice", "third_practice"), ("Qualifying", "qualifying"), ("Sprint", "sprint")]


def _session_cols(date: str, time: str, prefix: str) -> str:
    local = _eastern(_utc_instant(date, time))
    return f"CAST({local} AS DATE) AS {prefix}_date, strftime({local}, '%H:%M:%S') AS {prefix}_time"


SCHEDULE_CTE = f"""
cal_parsed AS (
    SELECT doc_id, season, fetched_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS j
    FROM calendar_feed
),
cal_usable AS (
    SELECT * FROM cal_parsed
    WHERE json_type(j, '$.MRData.RaceTable.Races') = 'ARRAY'
      AND json_array_length(j, '$.MRData.RaceTable.Races') > 0
),
cal_latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY season ORDER BY fetched_at DESC, doc_id DESC) AS rn
                   FROM cal_usable) WHERE rn = 1
),
cal_races AS (
    SELECT season, unnest(json_extract(j, '$.MRData.RaceTable.Races[*]')) AS r FROM cal_latest
),
schedule AS (
    SELECT season,
        {_whole("json_extract_string(r, '$.round')")} AS round,
        json_extract_string(r, '$.raceName') AS race,
        json_extract_string(r, '$.Circuit.circuitName') AS circuit,
        coalesce(json_extract_string(r, '$.Circuit.Location.locality'), 'None') || ', '
            || coalesce(json_extract_string(r, '$.Circuit.Location.country'), 'None') AS location,
        {_session_cols("json_extract_string(r, '$.date')", "json_extract_string(r, '$.time')", "race")},
        {", ".join(_session_cols(f"json_extract_string(r, '$.{f}.date')", f"json_extract_string(r, '$.{f}.time')", p)
                   for f, p in _SESSIONS)}
    FROM cal_races
)"""

_NUMBERED = "regexp_full_match(trim(requested_round), '[+-]?[0-9]+')"

def _stored_cte(source: str = "race_feed") -> str:
    """Rounds a backfill of numbered polls then a live load of 'last' polls would store from ``source``."""
    return f"""
{_headers_cte(source)},
{SCHEDULE_CTE},
sprint_cal AS (
    SELECT season, race AS race_name, bool_or(sprint_date IS NOT NULL) AS needs_sprint
    FROM schedule GROUP BY season, race
),
{_chosen_cte("bf_chosen", _NUMBERED)},
{_chosen_cte("lv_chosen", "requested_round = 'last'")},
bf_cands AS (
    SELECT c.season, c.round_number, c.doc_id, c.fetched_at, coalesce(s.needs_sprint, FALSE) AS needs_sprint,
           sp.doc_id AS sprint_doc_id
    FROM bf_chosen c
    LEFT JOIN sprint_cal s ON s.season = c.season AND s.race_name = c.race_name
    LEFT JOIN bf_chosen sp ON sp.kind = 'sprint' AND sp.season = c.season AND sp.round_number = c.round_number
    WHERE c.kind = 'results'
),
bf_loaded AS (SELECT * FROM bf_cands WHERE NOT (needs_sprint AND sprint_doc_id IS NULL)),
lv_cands AS (
    SELECT c.season, c.round_number, c.doc_id, c.fetched_at, coalesce(s.needs_sprint, FALSE) AS needs_sprint,
           sp.doc_id AS sprint_doc_id
    FROM lv_chosen c
    LEFT JOIN sprint_cal s ON s.season = c.season AND s.race_name = c.race_name
    LEFT JOIN lv_chosen sp ON sp.kind = 'sprint' AND sp.season = c.season AND sp.round_number = c.round_number
    WHERE c.kind = 'results'
),
lv_eligible AS (
    SELECT *, max(round_number) OVER (PARTITION BY season ORDER BY fetched_at, doc_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM lv_cands WHERE NOT (needs_sprint AND sprint_doc_id IS NULL)
),
bf_marks AS (SELECT season, max(round_number) AS mark FROM bf_loaded GROUP BY season),
lv_loaded AS (
    SELECT e.* FROM lv_eligible e LEFT JOIN bf_marks m USING (season)
    WHERE e.round_number > greatest(coalesce(m.mark, 0), coalesce(e.earlier, 0))
),
bf_res_docs AS (
    SELECT l.doc_id, l.season, l.round_number, c.race_name, c.race_date
    FROM bf_loaded l JOIN bf_chosen c ON c.doc_id = l.doc_id
),
lv_res_docs AS (
    SELECT l.doc_id, l.season, l.round_number, c.race_name, c.race_date
    FROM lv_loaded l JOIN lv_chosen c ON c.doc_id = l.doc_id
),
bf_spr_docs AS (
    SELECT c.doc_id, l.season, l.round_number, c.race_name, c.race_date
    FROM bf_loaded l JOIN bf_chosen c ON c.doc_id = l.sprint_doc_id WHERE l.needs_sprint
),
lv_spr_docs AS (
    SELECT c.doc_id, l.season, l.round_number, c.race_name, c.race_date
    FROM lv_loaded l JOIN lv_chosen c ON c.doc_id = l.sprint_doc_id WHERE l.needs_sprint
),
{_flatten_cte("bf_results", "bf_res_docs", "results")},
{_flatten_cte("lv_results", "lv_res_docs", "results", grid_remap="21")},
{_flatten_cte("bf_sprint", "bf_spr_docs", "sprint")},
{_flatten_cte("lv_sprint", "lv_spr_docs", "sprint")},
stored_results AS (SELECT * FROM bf_results UNION ALL SELECT * FROM lv_results),
stored_sprint AS (SELECT * FROM bf_sprint UNION ALL SELECT * FROM lv_sprint),
stored_keys AS (SELECT season, round_number FROM bf_loaded UNION ALL SELECT season, round_number FROM lv_loaded)"""


STORED_CTE = _stored_cte()

PICKS_CTE = f"""
tabs AS (
    SELECT season, sheet, min(exported_at) AS exported_at FROM pick_sheets
    WHERE regexp_full_match(sheet, '[1-9][0-9]*') GROUP BY season, sheet
),
picks AS (
    SELECT p.season, p.sheet, p.name, {_iso_date("p.race_date")} AS race_date, p.race_name, p.driver
    FROM pick_sheets p JOIN tabs t ON p.season = t.season AND p.sheet = t.sheet AND p.exported_at = t.exported_at
)"""

FACTS_CTE = f"""
{STORED_CTE},
{PICKS_CTE},
scored AS (
    SELECT p.season, p.sheet, p.name, p.race_date, r.race_year, p.race_name, r.round_number, p.driver,
           r.driver_id, r.constructor, r.constructor_id, r.grid, ex.gp AS expected_points,
           r.position AS gp_position, s.position AS sprint_position, r.fastest_lap_rank,
           g.gp AS gp_points, sp.sprint AS sprint_points, f.fastest_lap AS fastest_lap_points
    FROM picks p
    LEFT JOIN stored_results r ON p.season = r.season AND p.driver = r.driver AND p.race_name = r.race_name
    LEFT JOIN stored_sprint s ON p.season = s.season AND p.driver = s.driver AND p.race_name = s.race_name
    LEFT JOIN scoring ex ON r.grid = ex.position
    LEFT JOIN scoring g ON r.position = g.position
    LEFT JOIN scoring sp ON s.position = sp.position
    LEFT JOIN scoring f ON r.fastest_lap_rank = f.position
),
totals AS (
    SELECT *, CAST(coalesce(gp_points, 0) + coalesce(sprint_points, 0) + coalesce(fastest_lap_points, 0)
                   AS INTEGER) AS total_points
    FROM scored
),
facts AS (
    SELECT season, name, race_date, race_year, race_name, round_number, driver, driver_id, constructor,
           constructor_id, grid, expected_points, gp_position, sprint_position, fastest_lap_rank, gp_points,
           sprint_points, fastest_lap_points, total_points,
           CAST(total_points - coalesce(expected_points, 0) AS INTEGER) AS points_variance,
           CAST(sum(total_points) OVER (PARTITION BY season, name ORDER BY round_number ASC NULLS LAST)
                AS BIGINT) AS cumulative_points,
           CAST(rank() OVER (PARTITION BY season ORDER BY total_points DESC) AS BIGINT) AS rank_best_week,
           CAST(rank() OVER (PARTITION BY season, round_number ORDER BY total_points DESC) AS BIGINT)
               AS rank_individual_gp,
           avg(total_points) OVER (PARTITION BY season, name) AS avg_individual_points_gp
    FROM totals
)"""

# ----------------------------------------------------------------- statements

RACE_HEADERS_SQL = f"""WITH {HEADERS_CTE}
SELECT doc_id, kind, fetched_at, season, round_number, race_name, race_date, reason IS NULL AS valid, reason
FROM headers"""

CHOSEN_DOCUMENTS_SQL = f"""WITH {HEADERS_CTE}, {_chosen_cte("chosen", "TRUE")}
SELECT kind, season, round_number, doc_id, fetched_at, documents, valid_documents FROM chosen"""

ROUND_REJECTS_SQL = f"""WITH {HEADERS_CTE},
keyed AS (SELECT * FROM headers WHERE season IS NOT NULL AND round_number IS NOT NULL),
latest AS (
    SELECT kind, season, round_number, reason, fetched_at, count(*) OVER w AS documents,
           count(*) FILTER (WHERE reason IS NULL) OVER w AS valid_documents,
           row_number() OVER (PARTITION BY kind, season, round_number ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM keyed WINDOW w AS (PARTITION BY kind, season, round_number)
)
SELECT kind, season, round_number, documents, reason, fetched_at AS last_fetched_at
FROM latest WHERE rn = 1 AND valid_documents = 0"""

RESULTS_FLATTEN_SQL = f"""WITH {HEADERS_CTE}, {_chosen_cte("chosen", "TRUE")},
res_docs AS (SELECT doc_id, season, round_number, race_name, race_date FROM chosen WHERE kind = 'results'),
{_flatten_cte("flat", "res_docs", "results")}
SELECT * FROM flat"""

SPRINT_RESULTS_SQL = f"""WITH {HEADERS_CTE}, {_chosen_cte("chosen", "TRUE")},
spr_docs AS (SELECT doc_id, season, round_number, race_name, race_date FROM chosen WHERE kind = 'sprint'),
{_flatten_cte("flat", "spr_docs", "sprint")}
SELECT race_name, race_date, race_year, round_number, position, points, driver, driver_id, constructor,
       constructor_id, grid, status, season FROM flat"""

CALENDAR_LOAD_SQL = f"""WITH {SCHEDULE_CTE}
SELECT * FROM schedule"""

LIVE_ROUND_LOAD_SQL = f"""WITH {STORED_CTE}
SELECT * FROM lv_results"""

SEASON_BACKFILL_SQL = f"""WITH {STORED_CTE}
SELECT * FROM bf_results"""

PICKS_INGEST_SQL = f"""WITH {PICKS_CTE}
SELECT season, sheet, name, race_date, race_name, driver FROM picks"""

SHEET_GATE_SQL = """SELECT DISTINCT season, sheet,
       CASE WHEN regexp_full_match(sheet, '[1-9][0-9]*') THEN TRY_CAST(sheet AS INTEGER) END AS round_number,
       regexp_full_match(sheet, '[1-9][0-9]*') AND TRY_CAST(sheet AS INTEGER) IS NOT NULL AS accepted
FROM pick_sheets"""

SHEET_CATALOGUE_SQL = """SELECT season, sheet, count(*) AS rows, count(DISTINCT exported_at) AS exports,
       min(exported_at) AS first_export, max(exported_at) AS last_export
FROM pick_sheets GROUP BY season, sheet"""

EXTENDED_FACTS_SQL = f"""WITH {FACTS_CTE}
SELECT * FROM facts"""

BASIC_FACTS_SQL = f"""WITH {FACTS_CTE}
SELECT season, name, race_date, race_year, race_name, round_number, driver, driver_id, constructor,
       constructor_id, grid, gp_position, sprint_position, fastest_lap_rank, gp_points, sprint_points,
       fastest_lap_points, total_points FROM facts"""

SEASON_STANDINGS_SQL = f"""WITH {FACTS_CTE},
table_ AS (
    SELECT season, name, CAST(sum(total_points) AS BIGINT) AS total_points, count(*) AS picks,
           count(DISTINCT round_number) AS rounds
    FROM facts GROUP BY season, name
)
SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY total_points DESC) AS INTEGER) AS standing FROM table_"""

PLAYER_ROUND_SCORES_SQL = f"""WITH {FACTS_CTE},
per AS (
    SELECT season, name, round_number, count(*) AS picks, CAST(sum(total_points) AS BIGINT) AS round_points
    FROM facts GROUP BY season, name, round_number
)
SELECT *, CAST(sum(round_points) OVER (PARTITION BY season, name ORDER BY round_number ASC NULLS LAST
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_points
FROM per"""

DRIVER_PICK_VALUE_SQL = f"""WITH {FACTS_CTE}
SELECT season, driver, count(*) AS picks, CAST(sum(total_points) AS BIGINT) AS points,
       sum(total_points) / count(*) AS avg_points
FROM facts GROUP BY season, driver"""

CONSTRUCTOR_PICK_SHARE_SQL = f"""WITH {FACTS_CTE},
per AS (SELECT season, constructor_id, count(*) AS picks, CAST(sum(total_points) AS BIGINT) AS points
        FROM facts GROUP BY season, constructor_id)
SELECT season, constructor_id, picks, picks / sum(picks) OVER (PARTITION BY season) AS share, points FROM per"""

POINTS_VARIANCE_BY_DRIVER_SQL = f"""WITH {FACTS_CTE}
SELECT season, driver_id, count(*) AS picks, CAST(sum(points_variance) AS BIGINT) AS total_variance,
       sum(points_variance) / count(*) AS avg_variance, count(*) FILTER (WHERE points_variance > 0) AS beat
FROM facts WHERE driver_id IS NOT NULL GROUP BY season, driver_id"""

DRIVER_PICK_SHARE_SQL = f"""WITH {PICKS_CTE},
per AS (SELECT season, CAST(sheet AS INTEGER) AS round_number, driver, count(*) AS picks
        FROM picks GROUP BY ALL)
SELECT *, picks / sum(picks) OVER (PARTITION BY season, round_number) AS share FROM per"""

DUPLICATE_PICK_GROUPS_SQL = f"""WITH {PICKS_CTE}
SELECT season, sheet, name, race_date, race_name, driver, count(*) AS copies
FROM picks GROUP BY ALL HAVING count(*) >= 2"""

MULTI_PICK_ROUNDS_SQL = f"""WITH {PICKS_CTE}
SELECT season, sheet, name, count(DISTINCT driver) AS drivers, count(*) AS rows
FROM picks WHERE name IS NOT NULL GROUP BY season, sheet, name HAVING count(DISTINCT driver) >= 2"""

PLAYER_PARTICIPATION_SQL = f"""WITH {PICKS_CTE}
SELECT season, name, count(DISTINCT CAST(sheet AS INTEGER)) AS rounds, count(*) AS picks,
       min(CAST(sheet AS INTEGER)) AS first_round, max(CAST(sheet AS INTEGER)) AS last_round
FROM picks WHERE name IS NOT NULL GROUP BY season, name"""

PLAYER_RETENTION_SQL = f"""WITH {PICKS_CTE},
players AS (SELECT DISTINCT season, name FROM picks WHERE name IS NOT NULL)
SELECT p.season, count(*) AS players,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM players q WHERE q.season = p.season + 1 AND q.name = p.name))
           AS returning,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM players q WHERE q.season = p.season - 1
                                                                   AND q.name = p.name)) AS new
FROM players p GROUP BY p.season"""

GRID_GAIN_SQL = f"""WITH {HEADERS_CTE}, {_chosen_cte("chosen", "TRUE")},
res_docs AS (SELECT doc_id, season, round_number, race_name, race_date FROM chosen WHERE kind = 'results'),
{_flatten_cte("flat", "res_docs", "results")}
SELECT season, driver_id, count(*) AS starts, avg(grid - position) AS avg_gain,
       CAST(max(grid - position) AS INTEGER) AS best_gain, CAST(min(grid - position) AS INTEGER) AS worst_gain
FROM flat WHERE grid > 0 GROUP BY season, driver_id"""

_DRIVER_POINTS_CTE = """
round_points AS (
    SELECT coalesce(r.season, s.season) AS season, coalesce(r.round_number, s.round_number) AS round_number,
           coalesce(r.driver_id, s.driver_id) AS driver_id, r.driver, r.constructor, r.constructor_id,
           r.driver_id IS NOT NULL AS in_results,
           coalesce(g.gp, 0) AS gp_points, coalesce(f.fastest_lap, 0) AS fastest_lap_points,
           coalesce(sp.sprint, 0) AS sprint_points,
           coalesce(g.gp, 0) + coalesce(f.fastest_lap, 0) + coalesce(sp.sprint, 0) AS points
    FROM stored_results r
    FULL JOIN stored_sprint s ON r.season = s.season AND r.round_number = s.round_number
                             AND r.driver_id = s.driver_id
    LEFT JOIN scoring g ON r.position = g.position
    LEFT JOIN scoring f ON r.fastest_lap_rank = f.position
    LEFT JOIN scoring sp ON s.position = sp.position
)"""

DRIVER_FANTASY_TABLE_SQL = f"""WITH {STORED_CTE}, {_DRIVER_POINTS_CTE},
tbl AS (
    SELECT season, driver_id, count(*) FILTER (WHERE in_results) AS races,
           CAST(sum(gp_points) AS BIGINT) AS gp_points, CAST(sum(sprint_points) AS BIGINT) AS sprint_points,
           CAST(sum(fastest_lap_points) AS BIGINT) AS fastest_lap_points, CAST(sum(points) AS BIGINT) AS total_points
    FROM round_points
    WHERE (season, driver_id) IN (SELECT season, driver_id FROM stored_results)
    GROUP BY season, driver_id
)
SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY total_points DESC) AS INTEGER) AS standing FROM tbl"""

HINDSIGHT_BEST_PICK_SQL = f"""WITH {STORED_CTE}, {_DRIVER_POINTS_CTE},
ranked AS (SELECT *, max(points) OVER (PARTITION BY season, round_number) AS best FROM round_points
           WHERE in_results)
SELECT season, round_number, driver_id, driver, CAST(points AS INTEGER) AS points FROM ranked WHERE points = best"""

# Cut-off between responses already loaded and newly arrived ones (2026-06-01 UTC).
_CUTOFF = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"
_BEFORE_CUTOFF = f"(SELECT * FROM race_feed WHERE fetched_at < {_CUTOFF})"

ROSTER_LOAD_SQL = """WITH ros AS (
    SELECT doc_id, season, fetched_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM roster_feed
),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY season ORDER BY fetched_at DESC, doc_id DESC) AS rn
                   FROM ros WHERE j IS NOT NULL) WHERE rn = 1
),
drv AS (SELECT season, unnest(json_extract(j, '$.MRData.DriverTable.Drivers[*]')) AS d FROM latest)
SELECT season, json_extract_string(d, '$.givenName') || ' ' || json_extract_string(d, '$.familyName') AS driver,
       json_extract_string(d, '$.driverId') AS driver_id
FROM drv"""

SPRINT_GATE_SQL = f"""WITH {HEADERS_CTE}, {SCHEDULE_CTE}, {_chosen_cte("chosen", "TRUE")},
sprint_cal AS (SELECT season, race AS race_name, bool_or(sprint_date IS NOT NULL) AS needs
               FROM schedule GROUP BY season, race)
SELECT c.season, c.round_number, c.race_name, coalesce(s.needs, FALSE) AS scheduled
FROM chosen c LEFT JOIN sprint_cal s ON s.season = c.season AND s.race_name = c.race_name
WHERE c.kind = 'sprint'"""

LATEST_ROUND_SQL = f"""WITH {HEADERS_CTE}, {_chosen_cte("chosen", "TRUE")}
SELECT season, round_number, race_name, race_date, doc_id FROM chosen WHERE kind = 'results'
ORDER BY season DESC, round_number DESC LIMIT 1"""

CALENDAR_RACE_LOOKUP_SQL = f"""WITH {HEADERS_CTE}, {SCHEDULE_CTE}, {_chosen_cte("chosen", "TRUE")},
cal AS (SELECT season, race AS race_name, min(round) AS calendar_round,
               arg_min(sprint_date IS NOT NULL, round) AS has_sprint
        FROM schedule GROUP BY season, race)
SELECT c.season, c.round_number, c.race_name, cal.calendar_round, coalesce(cal.has_sprint, FALSE) AS has_sprint
FROM chosen c LEFT JOIN cal ON cal.season = c.season AND cal.race_name = c.race_name
WHERE c.kind = 'results'"""

_MARKS = """
marks AS (SELECT season, max(round_number) AS mark FROM stored_keys GROUP BY season),
calendar_seasons AS (SELECT DISTINCT season FROM calendar_feed),
season_marks AS (
    SELECT s.season, CAST(coalesce(m.mark, 0) AS INTEGER) AS mark
    FROM calendar_seasons s LEFT JOIN marks m USING (season)
)"""

ROUND_MARKS_SQL = f"""WITH {_stored_cte(_BEFORE_CUTOFF)}, {_MARKS}
SELECT season, mark FROM season_marks"""

NEW_ROUND_GATE_SQL = f"""WITH {_stored_cte(_BEFORE_CUTOFF)}, {_MARKS},
{_headers_cte("race_feed", prefix="all_")},
{_chosen_cte("later", f"requested_round = 'last' AND fetched_at >= {_CUTOFF}", headers="all_headers")}
SELECT l.season, l.round_number, coalesce(m.mark, 0) AS mark, l.round_number > coalesce(m.mark, 0) AS passes
FROM later l LEFT JOIN season_marks m USING (season)
WHERE l.kind = 'results'"""

TEAMMATE_HEAD_TO_HEAD_SQL = f"""WITH {STORED_CTE}
SELECT a.season, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(DISTINCT a.round_number) AS races,
       count(DISTINCT CASE WHEN a.position < b.position THEN a.round_number END) AS a_ahead,
       count(DISTINCT CASE WHEN b.position < a.position THEN a.round_number END) AS b_ahead
FROM stored_results a JOIN stored_results b
  ON a.season = b.season AND a.round_number = b.round_number AND a.constructor_id = b.constructor_id
 AND a.driver_id < b.driver_id
GROUP BY a.season, a.constructor_id, a.driver_id, b.driver_id"""

DRIVER_ROLLING_FORM_SQL = f"""WITH {STORED_CTE},
g AS (SELECT r.season, r.round_number, r.driver_id, CAST(coalesce(s.gp, 0) AS INTEGER) AS gp_points
      FROM stored_results r LEFT JOIN scoring s ON r.position = s.position)
SELECT season, round_number, driver_id, gp_points,
       avg(gp_points) OVER (PARTITION BY season, driver_id ORDER BY round_number
                            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS form
FROM g"""

SPRINT_WEEKEND_SUMMARY_SQL = f"""WITH {STORED_CTE},
wk AS (SELECT season, round_number, max(CASE WHEN position = 1 THEN driver_id END) AS sprint_winner
       FROM stored_sprint GROUP BY season, round_number),
rw AS (SELECT season, round_number, max(CASE WHEN position = 1 THEN driver_id END) AS race_winner
       FROM stored_results GROUP BY season, round_number),
both_ AS (
    SELECT s.season, s.round_number, count(DISTINCT s.driver_id) AS both_scored
    FROM stored_sprint s JOIN stored_results r USING (season, round_number, driver_id)
    JOIN scoring ss ON ss.position = s.position JOIN scoring gs ON gs.position = r.position
    WHERE ss.sprint > 0 AND gs.gp > 0 GROUP BY s.season, s.round_number
)
SELECT wk.season, wk.round_number, sprint_winner, race_winner,
       coalesce(sprint_winner = race_winner, FALSE) AS same_winner,
       CAST(coalesce(both_scored, 0) AS BIGINT) AS both_scored
FROM wk LEFT JOIN rw USING (season, round_number) LEFT JOIN both_ USING (season, round_number)"""

CONSTRUCTOR_FANTASY_POINTS_SQL = f"""WITH {STORED_CTE}, {_DRIVER_POINTS_CTE}
SELECT season, constructor_id, arg_max(constructor, round_number) AS constructor,
       count(DISTINCT round_number) AS races, CAST(sum(points) AS BIGINT) AS points
FROM round_points WHERE in_results GROUP BY season, constructor_id"""

PLAYER_REGRET_SQL = f"""WITH {FACTS_CTE}, {_DRIVER_POINTS_CTE},
best AS (SELECT season, round_number, max(points) AS best_possible FROM round_points WHERE in_results
         GROUP BY season, round_number),
mine AS (SELECT season, name, round_number, max(total_points) AS best_pick FROM facts
         WHERE round_number IS NOT NULL GROUP BY season, name, round_number)
SELECT m.season, m.name, m.round_number, m.best_pick, CAST(b.best_possible AS INTEGER) AS best_possible,
       CAST(b.best_possible - m.best_pick AS INTEGER) AS regret
FROM mine m JOIN best b USING (season, round_number)"""

ROUND_LEADERBOARD_TOP10_SQL = f"""WITH {FACTS_CTE},
per AS (SELECT season, name, round_number, CAST(sum(total_points) AS BIGINT) AS round_points
        FROM facts WHERE round_number IS NOT NULL GROUP BY season, name, round_number),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY season, round_number ORDER BY round_points DESC) AS INTEGER)
                     AS place FROM per)
SELECT season, round_number, name, round_points, place FROM ranked WHERE place <= 10"""

UNMATCHED_PICKS_SQL = f"""WITH {FACTS_CTE},
um AS (SELECT season, CAST(sheet AS INTEGER) AS round_number, name, race_name, driver, count(*) AS picks
       FROM scored WHERE round_number IS NULL GROUP BY ALL)
SELECT u.*,
    CASE WHEN NOT EXISTS (SELECT 1 FROM stored_results r WHERE r.season = u.season AND r.race_name = u.race_name)
              THEN 'not raced'
         WHEN u.driver IS NULL THEN 'no driver'
         WHEN NOT EXISTS (SELECT 1 FROM stored_results r WHERE r.season = u.season AND r.race_name = u.race_name
                                                          AND r.driver = u.driver) THEN 'unknown driver'
         ELSE 'other' END AS cause
FROM um u"""

PLAYER_LONGEST_STREAK_SQL = f"""WITH {PICKS_CTE},
entered AS (SELECT DISTINCT season, name, CAST(sheet AS INTEGER) AS r FROM picks WHERE name IS NOT NULL),
islands AS (SELECT *, r - row_number() OVER (PARTITION BY season, name ORDER BY r) AS g FROM entered),
runs AS (SELECT season, name, count(*) AS len, min(r) AS start FROM islands GROUP BY season, name, g),
best AS (SELECT *, row_number() OVER (PARTITION BY season, name ORDER BY len DESC, start) AS rn FROM runs)
SELECT season, name, CAST(len AS INTEGER) AS longest, CAST(start AS INTEGER) AS streak_start FROM best WHERE rn = 1"""

PLAYER_NAME_VARIANTS_SQL = f"""WITH {PICKS_CTE},
per AS (SELECT season, name, count(*) AS rows,
               lower(regexp_replace(name, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS norm
        FROM picks WHERE name IS NOT NULL GROUP BY season, name),
grp AS (SELECT *, count(*) OVER (PARTITION BY season, norm) AS variants,
               first_value(name) OVER (PARTITION BY season, norm ORDER BY rows DESC, name) AS canonical
        FROM per)
SELECT season, name, canonical, rows FROM grp WHERE variants >= 2"""

FEED_LATENCY_SQL = f"""WITH {HEADERS_CTE}, {_chosen_cte("chosen", "TRUE")},
starts AS (
    SELECT c.kind, c.season, c.round_number, c.fetched_at,
           timezone('UTC', {_utc_instant("h.race_date_text", "h.race_time_text")}) AS race_start
    FROM chosen c JOIN headers h USING (doc_id)
),
before AS (
    SELECT c.kind, c.season, c.round_number, count(*) FILTER (WHERE k.fetched_at < c.fetched_at) AS polls_before
    FROM chosen c JOIN chosen_keyed k USING (kind, season, round_number)
    GROUP BY c.kind, c.season, c.round_number
)
SELECT s.kind, s.season, s.round_number, s.race_start,
       CAST(floor((epoch_us(s.fetched_at) - epoch_us(s.race_start)) / 60000000.0) AS BIGINT) AS delay_minutes,
       b.polls_before
FROM starts s JOIN before b USING (kind, season, round_number)"""

RESULT_CORRECTIONS_SQL = f"""WITH {HEADERS_CTE}, {_chosen_cte("chosen", "TRUE")},
later AS (
    SELECT h.kind, h.season, h.round_number, h.doc_id, c.doc_id AS first_doc
    FROM headers h JOIN chosen c USING (kind, season, round_number)
    WHERE h.reason IS NULL AND (h.fetched_at > c.fetched_at OR (h.fetched_at = c.fetched_at AND h.doc_id > c.doc_id))
),
docs AS (SELECT doc_id FROM later UNION SELECT first_doc FROM later),
entries AS (
    SELECT p.doc_id, unnest(CASE p.kind WHEN 'results' THEN json_extract(p.j, '$.MRData.RaceTable.Races[0].Results[*]')
                                      ELSE json_extract(p.j, '$.MRData.RaceTable.Races[0].SprintResults[*]') END) AS e
    FROM parsed p JOIN docs USING (doc_id)
),
pos AS (SELECT doc_id, json_extract_string(e, '$.Driver.driverId') AS driver_id,
               {_whole("json_extract_string(e, '$.position')")} AS position FROM entries),
old AS (SELECT l.*, p.driver_id, p.position AS first_position FROM later l JOIN pos p ON p.doc_id = l.first_doc),
new AS (SELECT l.*, p.driver_id, p.position AS new_position FROM later l JOIN pos p ON p.doc_id = l.doc_id)
SELECT coalesce(n.kind, o.kind) AS kind, coalesce(n.season, o.season) AS season,
       coalesce(n.round_number, o.round_number) AS round_number, coalesce(n.doc_id, o.doc_id) AS doc_id,
       coalesce(n.driver_id, o.driver_id) AS driver_id, o.first_position, n.new_position
FROM new n FULL JOIN old o
  ON n.doc_id = o.doc_id AND n.first_doc = o.first_doc AND n.driver_id = o.driver_id
 AND n.kind = o.kind AND n.season = o.season AND n.round_number = o.round_number
WHERE o.first_position IS DISTINCT FROM n.new_position"""

LATE_PICKS_SQL = f"""WITH {SCHEDULE_CTE},
rows_ AS (SELECT p.*, CAST(p.sheet AS INTEGER) AS round_number FROM pick_sheets p
          WHERE regexp_full_match(p.sheet, '[1-9][0-9]*')),
firsts AS (SELECT season, sheet, min(exported_at) AS first_at FROM rows_ GROUP BY season, sheet),
deadlines AS (SELECT season, round AS round_number,
                     TRY_CAST(CAST(qualifying_date AS VARCHAR) || ' ' || qualifying_time AS TIMESTAMP) AS deadline
              FROM schedule),
late AS (
    SELECT r.season, r.round_number, r.name, r.driver, d.deadline, r.exported_at = f.first_at AS in_first,
           CASE WHEN regexp_full_match(r.submitted_at, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN TRY_STRPTIME(r.submitted_at, '%m/%d/%Y %H:%M:%S') END AS submitted
    FROM rows_ r JOIN deadlines d USING (season, round_number) JOIN firsts f USING (season, sheet)
    WHERE d.deadline IS NOT NULL
)
SELECT season, round_number, name, driver, submitted,
       CAST(floor((epoch_us(submitted) - epoch_us(any_value(deadline))) / 60000000.0) AS BIGINT) AS minutes_late,
       bool_or(in_first) AS in_first_export
FROM late WHERE submitted IS NOT NULL AND submitted >= deadline
GROUP BY season, round_number, name, driver, submitted"""

CALENDAR_REVISIONS_SQL = f"""WITH {SCHEDULE_CTE},
pairs AS (SELECT season, lag(doc_id) OVER (PARTITION BY season ORDER BY fetched_at, doc_id) AS from_doc,
                 doc_id AS to_doc FROM cal_usable),
vr AS (SELECT doc_id, unnest(json_extract(j, '$.MRData.RaceTable.Races[*]')) AS r FROM cal_usable),
races AS (SELECT doc_id, json_extract_string(r, '$.raceName') AS race,
                 {_whole("json_extract_string(r, '$.round')")} AS round, json_extract_string(r, '$.date') AS date
          FROM vr),
newer AS (SELECT p.season, p.from_doc, p.to_doc, r.race, r.round AS new_round, r.date AS new_date
          FROM pairs p JOIN races r ON r.doc_id = p.to_doc WHERE p.from_doc IS NOT NULL),
older AS (SELECT p.season, p.from_doc, p.to_doc, r.race, r.round AS old_round, r.date AS old_date
          FROM pairs p JOIN races r ON r.doc_id = p.from_doc WHERE p.from_doc IS NOT NULL),
both_ AS (
    SELECT coalesce(n.season, o.season) AS season, coalesce(n.from_doc, o.from_doc) AS from_doc,
           coalesce(n.to_doc, o.to_doc) AS to_doc, coalesce(n.race, o.race) AS race,
           CASE WHEN o.to_doc IS NULL THEN 'added' WHEN n.to_doc IS NULL THEN 'dropped'
                WHEN o.old_round IS DISTINCT FROM n.new_round THEN 'renumbered'
                WHEN o.old_date IS DISTINCT FROM n.new_date THEN 'moved' END AS change,
           o.old_round, n.new_round
    FROM newer n FULL JOIN older o
      ON n.season = o.season AND n.from_doc = o.from_doc AND n.to_doc = o.to_doc AND n.race = o.race
)
SELECT * FROM both_ WHERE change IS NOT NULL"""

ROSTER_CHANGES_SQL = """WITH ros AS (
    SELECT doc_id, season, fetched_at, payload::JSON AS j FROM roster_feed WHERE json_valid(payload)
),
chain AS (SELECT season, lag(doc_id) OVER (ORDER BY fetched_at, doc_id) AS from_doc, doc_id AS to_doc FROM ros),
members AS (
    SELECT DISTINCT doc_id, driver_id FROM (
        SELECT doc_id, json_extract_string(d, '$.driverId') AS driver_id
        FROM (SELECT doc_id, unnest(json_extract(j, '$.MRData.DriverTable.Drivers[*]')) AS d FROM ros))
    WHERE driver_id IS NOT NULL
),
newer AS (SELECT c.season, c.from_doc, c.to_doc, m.driver_id FROM chain c JOIN members m ON m.doc_id = c.to_doc
          WHERE c.from_doc IS NOT NULL),
older AS (SELECT c.season, c.from_doc, c.to_doc, m.driver_id FROM chain c JOIN members m ON m.doc_id = c.from_doc
          WHERE c.from_doc IS NOT NULL)
SELECT coalesce(n.season, o.season) AS season, coalesce(n.from_doc, o.from_doc) AS from_doc,
       coalesce(n.to_doc, o.to_doc) AS to_doc, coalesce(n.driver_id, o.driver_id) AS driver_id,
       CASE WHEN o.driver_id IS NULL THEN 'joined' ELSE 'left' END AS change
FROM newer n FULL JOIN older o ON n.to_doc = o.to_doc AND n.driver_id = o.driver_id
WHERE n.driver_id IS NULL OR o.driver_id IS NULL"""

FASTEST_LAP_MASK_SQL = f"""WITH {HEADERS_CTE}, {_chosen_cte("chosen", "TRUE")},
res_docs AS (SELECT doc_id, season, round_number, race_name, race_date FROM chosen WHERE kind = 'results'),
{_flatten_cte("flat", "res_docs", "results")},
faulty AS (SELECT DISTINCT season, race_name FROM chosen WHERE kind = 'results' AND season = 2024
           AND round_number = 8)
SELECT race_name, race_date, race_year, round_number, position, points,
       CASE WHEN EXISTS (SELECT 1 FROM faulty x WHERE x.season = flat.season AND x.race_name = flat.race_name)
            THEN NULL ELSE fastest_lap_rank END AS fastest_lap_rank,
       driver, driver_id, constructor, constructor_id, grid, status, season
FROM flat"""

RAW_FEED_ARCHIVE_SQL = "SELECT kind, season, payload FROM race_feed"

ROUND_CSV_EXPORT_SQL = f"""WITH {HEADERS_CTE}, {_chosen_cte("chosen", "TRUE")},
res_docs AS (SELECT doc_id, season, round_number, race_name, race_date FROM chosen WHERE kind = 'results'),
spr_docs AS (SELECT doc_id, season, round_number, race_name, race_date FROM chosen WHERE kind = 'sprint'),
{_flatten_cte("res", "res_docs", "results")},
{_flatten_cte("spr", "spr_docs", "sprint")},
rows_ AS (SELECT 'results' AS kind, * FROM res
          UNION ALL SELECT 'sprint' AS kind, race_name, race_date, race_year, round_number, position, points,
                           NULL AS fastest_lap_rank, driver, driver_id, constructor, constructor_id, grid, status,
                           season FROM spr)
SELECT kind || '_' || season || '_' || round_number || '_' || replace(race_name, ' ', '') AS export_key, *
FROM rows_"""

PICKS_CSV_EXPORT_SQL = f"""WITH {PICKS_CTE}
SELECT 'picks_' || season || '_' || sheet AS export_key, season, name, race_date, race_name, driver FROM picks"""

FEED_HEALTH_STREAM_SQL = f"""WITH {HEADERS_CTE}
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS window_start, kind,
       count(*) AS documents, count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE http_status <> 200) AS errors, count(*) FILTER (WHERE reason = 'json') AS broken
FROM headers GROUP BY ALL"""

# The refresh, incremental and streaming forms must store exactly what the batch queries compute.
LEAGUE_REFRESH_SQL = EXTENDED_FACTS_SQL
INCREMENTAL_FACT_REFRESH_SQL = EXTENDED_FACTS_SQL
ROUND_STREAM_LOAD_SQL = LIVE_ROUND_LOAD_SQL
PICKS_STREAM_LOAD_SQL = PICKS_INGEST_SQL
LIVE_STANDINGS_STREAM_SQL = SEASON_STANDINGS_SQL

DEADLINE_ADJUSTED_STANDINGS_SQL = f"""WITH {STORED_CTE},
tabs AS (
    SELECT season, sheet, min(exported_at) AS exported_at FROM pick_sheets
    WHERE regexp_full_match(sheet, '[1-9][0-9]*') GROUP BY season, sheet
),
chosen_rows AS (
    SELECT p.*, CAST(p.sheet AS INTEGER) AS round_number
    FROM pick_sheets p JOIN tabs t ON p.season = t.season AND p.sheet = t.sheet AND p.exported_at = t.exported_at
),
deadlines AS (
    SELECT * FROM (SELECT season, round AS round_number,
                          TRY_CAST(CAST(qualifying_date AS VARCHAR) || ' ' || qualifying_time AS TIMESTAMP) AS deadline
                   FROM schedule) WHERE deadline IS NOT NULL
),
flagged AS (
    SELECT c.season, c.name, c.race_name, c.driver,
           coalesce(CASE WHEN regexp_full_match(c.submitted_at,
                                                '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                         THEN TRY_STRPTIME(c.submitted_at, '%m/%d/%Y %H:%M:%S') END >= d.deadline, FALSE) AS late
    FROM chosen_rows c LEFT JOIN deadlines d USING (season, round_number)
),
on_time_scored AS (
    SELECT f.season, f.name, r.round_number,
           coalesce(g.gp, 0) + coalesce(sp.sprint, 0) + coalesce(fl.fastest_lap, 0) AS total_points
    FROM flagged f
    LEFT JOIN stored_results r ON f.season = r.season AND f.driver = r.driver AND f.race_name = r.race_name
    LEFT JOIN stored_sprint s ON f.season = s.season AND f.driver = s.driver AND f.race_name = s.race_name
    LEFT JOIN scoring g ON r.position = g.position
    LEFT JOIN scoring sp ON s.position = sp.position
    LEFT JOIN scoring fl ON r.fastest_lap_rank = fl.position
    WHERE NOT f.late
),
tbl AS (
    SELECT season, name, CAST(sum(total_points) AS BIGINT) AS total_points, count(*) AS picks,
           count(DISTINCT round_number) AS rounds
    FROM on_time_scored GROUP BY season, name
),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY total_points DESC) AS INTEGER) AS standing
           FROM tbl),
dropped AS (SELECT season, name, count(*) FILTER (WHERE late) AS late_picks FROM flagged GROUP BY season, name)
SELECT r.season, r.name, r.total_points, r.picks, r.rounds, r.standing, coalesce(d.late_picks, 0) AS late_picks
FROM ranked r LEFT JOIN dropped d ON r.season = d.season AND r.name IS NOT DISTINCT FROM d.name"""

# ------------------------------------------------------- further standings

STANDINGS_HISTORY_SQL = f"""WITH {FACTS_CTE},
earned AS (SELECT season, CAST(sheet AS INTEGER) AS round_number, name, sum(total_points) AS points FROM totals GROUP BY ALL),
rounds AS (SELECT DISTINCT season, round_number FROM earned),
players AS (SELECT season, name, min(round_number) AS first_round FROM earned GROUP BY ALL),
filled AS (
    SELECT p.season, r.round_number, p.name, CAST(coalesce(e.points, 0) AS BIGINT) AS round_points
    FROM players p JOIN rounds r ON r.season = p.season AND r.round_number >= p.first_round
    LEFT JOIN earned e ON e.season = p.season AND e.round_number = r.round_number AND e.name IS NOT DISTINCT FROM p.name
),
running AS (SELECT *, CAST(sum(round_points) OVER (PARTITION BY season, name ORDER BY round_number) AS BIGINT) AS total_points FROM filled),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY season, round_number ORDER BY total_points DESC) AS INTEGER) AS standing FROM running)
SELECT *, lag(standing) OVER (PARTITION BY season, name ORDER BY round_number) - standing AS moved FROM ranked"""

CAREER_STANDINGS_SQL = f"""WITH {FACTS_CTE},
register AS (
    SELECT *, lower(regexp_replace(name, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS norm FROM player_register
),
rows_ AS (
    SELECT t.season, t.total_points, (
        SELECT max(ROW(r.registered_at, r.entry_id, r.player_id)) FROM register r
        WHERE r.norm = lower(regexp_replace(t.name, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AND r.registered_at <= b.exported_at
    ) AS holder
    FROM totals t JOIN tabs b ON b.season = t.season AND b.sheet = t.sheet
),
careers AS (
    SELECT holder[3] AS player_id, count(DISTINCT season) AS seasons, count(*) AS picks, CAST(sum(total_points) AS BIGINT) AS total_points
    FROM rows_ GROUP BY ALL
)
SELECT player_id, (SELECT arg_max(r.name, ROW(r.registered_at, r.entry_id)) FROM player_register r WHERE r.player_id = c.player_id) AS name,
       seasons, picks, total_points,
       CASE WHEN player_id IS NOT NULL THEN CAST(rank() OVER (PARTITION BY player_id IS NULL ORDER BY total_points DESC) AS INTEGER) END AS standing
FROM careers c"""

LATE_PICK_POLICY_SQL = f"""WITH {STORED_CTE}, {PICKS_CTE},
deadlines AS (SELECT season, round, TRY_CAST(CAST(qualifying_date AS VARCHAR) || ' ' || qualifying_time AS TIMESTAMP) AS deadline FROM schedule),
notices AS (
    SELECT season, coalesce(from_round, 1) AS from_round, lower(trim(rule)) AS rule, announced_at, notice_id
    FROM late_pick_rules WHERE lower(trim(rule)) IN ('drop', 'zero', 'keep')
),
flagged AS (
    SELECT p.season, p.name, coalesce(g.gp, 0) + coalesce(sp.sprint, 0) + coalesce(fl.fastest_lap, 0) AS points,
           coalesce(CASE WHEN regexp_full_match(p.submitted_at, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                         THEN TRY_STRPTIME(p.submitted_at, '%m/%d/%Y %H:%M:%S') END >= d.deadline, FALSE) AS late,
           coalesce((SELECT arg_max(n.rule, ROW(n.from_round, n.announced_at, n.notice_id)) FROM notices n
                     WHERE n.season = p.season AND n.from_round <= CAST(p.sheet AS INTEGER)), 'keep') AS rule
    FROM pick_sheets p JOIN tabs t ON p.season = t.season AND p.sheet = t.sheet AND p.exported_at = t.exported_at
    LEFT JOIN deadlines d ON d.season = p.season AND d.round = CAST(p.sheet AS INTEGER)
    LEFT JOIN stored_results r ON p.season = r.season AND p.driver = r.driver AND p.race_name = r.race_name
    LEFT JOIN stored_sprint s ON p.season = s.season AND p.driver = s.driver AND p.race_name = s.race_name
    LEFT JOIN scoring g ON r.position = g.position
    LEFT JOIN scoring sp ON s.position = sp.position
    LEFT JOIN scoring fl ON r.fastest_lap_rank = fl.position
),
tbl AS (
    SELECT season, name, CAST(coalesce(sum(points) FILTER (WHERE NOT late OR rule = 'keep'), 0) AS BIGINT) AS total_points,
           count(*) FILTER (WHERE NOT late OR rule <> 'drop') AS picks, count(*) FILTER (WHERE late AND rule = 'drop') AS late_dropped,
           count(*) FILTER (WHERE late AND rule = 'zero') AS late_zeroed, count(*) FILTER (WHERE late AND rule = 'keep') AS late_kept
    FROM flagged GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY total_points DESC) AS INTEGER) AS standing FROM tbl"""

CORRECTED_STANDINGS_SQL = f"""WITH {FACTS_CTE},
latest AS (
    SELECT h.* FROM headers h
    WHERE h.reason IS NULL AND (
        (h.kind = 'results' AND EXISTS (SELECT 1 FROM stored_results r WHERE r.season = h.season AND r.round_number = h.round_number))
        OR (h.kind = 'sprint' AND EXISTS (SELECT 1 FROM stored_sprint r WHERE r.season = h.season AND r.round_number = h.round_number)))
    QUALIFY row_number() OVER (PARTITION BY kind, season, round_number ORDER BY fetched_at DESC, doc_id DESC) = 1
),
result_docs AS (SELECT * FROM latest WHERE kind = 'results'),
sprint_docs AS (SELECT * FROM latest WHERE kind = 'sprint'),
{_flatten_cte("new_results", "result_docs", "results")},
{_flatten_cte("new_sprint", "sprint_docs", "sprint")},
rescored AS (
    SELECT p.season, p.name, sum(coalesce(g.gp, 0) + coalesce(sp.sprint, 0) + coalesce(fl.fastest_lap, 0)) AS points
    FROM picks p
    LEFT JOIN new_results r ON p.season = r.season AND p.driver = r.driver AND p.race_name = r.race_name
    LEFT JOIN new_sprint s ON p.season = s.season AND p.driver = s.driver AND p.race_name = s.race_name
    LEFT JOIN scoring g ON r.position = g.position
    LEFT JOIN scoring sp ON s.position = sp.position
    LEFT JOIN scoring fl ON r.fastest_lap_rank = fl.position
    GROUP BY ALL
),
before AS (SELECT season, name, sum(total_points) AS points FROM totals GROUP BY ALL)
SELECT o.season, o.name, CAST(o.points AS BIGINT) AS old_points, CAST(n.points AS BIGINT) AS new_points,
       CAST(rank() OVER (PARTITION BY o.season ORDER BY o.points DESC) AS INTEGER) AS old_standing,
       CAST(rank() OVER (PARTITION BY o.season ORDER BY n.points DESC) AS INTEGER) AS new_standing
FROM before o JOIN rescored n ON n.season = o.season AND n.name IS NOT DISTINCT FROM o.name"""

ROUND_COMPLETENESS_SQL = f"""WITH {STORED_CTE}, {PICKS_CTE},
judged AS (
    SELECT s.season, s.round, s.race,
           CASE WHEN EXISTS (SELECT 1 FROM stored_results r WHERE r.season = s.season AND r.round_number = s.round) THEN 'stored'
                WHEN EXISTS (SELECT 1 FROM headers h WHERE h.kind = 'results' AND h.season = s.season AND h.round_number = s.round) THEN 'arrived'
                ELSE 'missing' END AS results,
           CASE WHEN s.sprint_date IS NULL THEN 'none'
                WHEN EXISTS (SELECT 1 FROM stored_sprint r WHERE r.season = s.season AND r.round_number = s.round) THEN 'stored'
                WHEN EXISTS (SELECT 1 FROM headers h WHERE h.kind = 'sprint' AND h.season = s.season AND h.round_number = s.round) THEN 'arrived'
                ELSE 'missing' END AS sprint,
           (SELECT bool_or(coalesce(r.race_name = s.race, FALSE)) FROM stored_results r WHERE r.season = s.season AND r.round_number = s.round) AS name_matches,
           (SELECT count(*) FROM picks p WHERE p.season = s.season AND CAST(p.sheet AS INTEGER) = s.round) AS picks,
           (SELECT count(*) FROM picks p SEMI JOIN stored_results r ON r.season = p.season AND r.race_name = p.race_name AND r.driver = p.driver
            WHERE p.season = s.season AND CAST(p.sheet AS INTEGER) = s.round) AS matched_picks
    FROM schedule s
)
SELECT *, coalesce(results = 'stored' AND sprint IN ('stored', 'none') AND name_matches AND matched_picks > 0, FALSE) AS complete FROM judged"""

CHAMPIONSHIP_TABLES_SQL = f"""WITH {STORED_CTE},
official AS (SELECT season, driver_id, constructor_id, points, position FROM stored_results
             UNION ALL SELECT season, driver_id, constructor_id, points, NULL FROM stored_sprint),
rows AS (SELECT season, 'driver' AS competition, driver_id AS competitor, points, position FROM official
         UNION ALL SELECT season, 'constructor', constructor_id, points, position FROM official),
table_of AS (SELECT season, competition, competitor, CAST(sum(points) AS BIGINT) AS points, count(*) FILTER (WHERE position = 1) AS wins
             FROM rows GROUP BY ALL),
places AS (SELECT t.season, t.competition, t.competitor, p.position,
                  (SELECT count(*) FROM rows r WHERE r.season = t.season AND r.competition = t.competition
                                                 AND r.competitor = t.competitor AND r.position = p.position) AS n
           FROM table_of t CROSS JOIN (SELECT DISTINCT position FROM rows WHERE position IS NOT NULL) p),
counts AS (SELECT season, competition, competitor, list(n ORDER BY position) AS counts FROM places GROUP BY ALL)
SELECT t.*, CAST(rank() OVER (PARTITION BY season, competition ORDER BY points DESC, counts DESC) AS INTEGER) AS standing
FROM table_of t JOIN counts USING (season, competition, competitor)"""

RESULTS_AUDIT_SQL = f"""WITH {STORED_CTE}, listed AS ({ROSTER_LOAD_SQL}),
rows AS (SELECT season, round_number, 'results' AS kind, position, fastest_lap_rank, driver_id, driver, race_name FROM stored_results
         UNION ALL SELECT season, round_number, 'sprint', position, NULL, driver_id, driver, race_name FROM stored_sprint),
rounds AS (SELECT season, round_number, kind, count(*) AS n FROM rows GROUP BY ALL)
SELECT season, round_number, kind, 'shared place' AS problem, CAST(position AS VARCHAR) AS subject FROM rows GROUP BY ALL HAVING count(position) > 1
UNION ALL
SELECT season, round_number, kind, 'shared fastest lap', CAST(fastest_lap_rank AS VARCHAR) FROM rows GROUP BY ALL HAVING count(fastest_lap_rank) > 1
UNION ALL
SELECT season, round_number, kind, 'repeated driver', driver_id FROM rows GROUP BY ALL HAVING count(driver_id) > 1
UNION ALL
SELECT season, round_number, kind, 'missing place', CAST(place AS VARCHAR)
FROM (SELECT *, unnest(range(1, n + 1)) AS place FROM rounds) g
WHERE NOT EXISTS (SELECT 1 FROM rows r WHERE r.season = g.season AND r.round_number = g.round_number AND r.kind = g.kind AND r.position = g.place)
UNION ALL
SELECT DISTINCT season, round_number, kind,
       CASE WHEN EXISTS (SELECT 1 FROM listed l WHERE l.season = r.season AND l.driver_id = r.driver_id) THEN 'other name' ELSE 'unknown driver' END, driver_id
FROM rows r
WHERE driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.season = r.season AND l.driver_id = r.driver_id AND l.driver = r.driver)
UNION ALL
SELECT DISTINCT season, round_number, kind,
       CASE WHEN EXISTS (SELECT 1 FROM schedule s WHERE s.season = r.season AND s.race = r.race_name) THEN 'other round' ELSE 'not scheduled' END, race_name
FROM rows r
WHERE race_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM schedule s WHERE s.season = r.season AND s.race = r.race_name AND s.round = r.round_number)"""

DASHBOARD_CUBE_SQL = f"""WITH {FACTS_CTE},
rows AS (SELECT season, CASE WHEN round_number IS NOT NULL THEN race_name END AS race_name, constructor_id, driver_id, name, total_points FROM facts)
SELECT concat_ws(',', CASE WHEN grouping(season) = 0 THEN 'season' END, CASE WHEN grouping(race_name) = 0 THEN 'race_name' END,
                 CASE WHEN grouping(constructor_id) = 0 THEN 'constructor_id' END, CASE WHEN grouping(driver_id) = 0 THEN 'driver_id' END) AS level,
       season, race_name, constructor_id, driver_id, count(*) AS picks, count(DISTINCT name) AS players,
       CAST(sum(total_points) AS BIGINT) AS total_points, CAST(median(total_points) AS DOUBLE) AS median_points
FROM rows GROUP BY CUBE (season, race_name, constructor_id, driver_id)"""

FEED_COMPACTION_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, arg_min(doc_id, (fetched_at, doc_id)) AS first_doc, min(fetched_at) AS first_fetched,
       max(fetched_at) AS last_fetched, count(*) AS responses, strlen(payload) AS payload_bytes
FROM {feed} GROUP BY payload""" for feed in ("race_feed", "calendar_feed", "roster_feed"))
