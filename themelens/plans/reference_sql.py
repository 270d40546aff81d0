"""Independent DuckDB formulations of the core queries, used as test oracles.

Each constant is SQL over views named after the input tables (``calls``,
``opportunities``, ``accounts``, ``user_snapshots``, ``user_roles``,
``theme_lexicon``) with ``{start}`` and ``{end}`` placeholders for the window's ISO
dates. They follow the query definitions directly (join, then unnest, then filter)
rather than the Spark plan, so a shared mistake is unlikely. Shares use exact
integer half-up rounding; DuckDB's ``round`` on doubles resolves some ties down.
"""

from __future__ import annotations

import datetime as dt

THEME_NAMES = (
    "theme_cost_tco",
    "theme_procurement_process",
    "theme_risk_concern",
    "theme_internal_stakeholders",
    "theme_security_compliance",
    "theme_timeline",
    "theme_integration_tech",
    "theme_implementation_services",
    "theme_customization",
    "theme_scalability",
    "theme_analytics_reporting",
    "theme_competitive",
    "theme_migration",
    "theme_checkout_payments",
    "theme_pos_omnichannel",
    "theme_b2b",
    "theme_international",
    "theme_ai",
    "theme_growth",
    "theme_local_payments",
    "theme_localisation",
    "theme_marketplace_crossborder",
)

# Flagship share columns: (column, theme, minimum hits), in report order.
REPORT_SHARES = (
    ("pct_cost_tco", "theme_cost_tco", 1),
    ("pct_cost_tco_3plus", "theme_cost_tco", 3),
    ("pct_procurement", "theme_procurement_process", 1),
    ("pct_procurement_3plus", "theme_procurement_process", 3),
    ("pct_risk", "theme_risk_concern", 1),
    ("pct_stakeholders", "theme_internal_stakeholders", 1),
    ("pct_security", "theme_security_compliance", 1),
    ("pct_timeline", "theme_timeline", 1),
    ("pct_integration", "theme_integration_tech", 1),
    ("pct_integration_3plus", "theme_integration_tech", 3),
    ("pct_impl_services", "theme_implementation_services", 1),
    ("pct_customization", "theme_customization", 1),
    ("pct_scalability", "theme_scalability", 1),
    ("pct_analytics", "theme_analytics_reporting", 1),
    ("pct_competitive", "theme_competitive", 1),
    ("pct_competitive_3plus", "theme_competitive", 3),
    ("pct_migration", "theme_migration", 1),
    ("pct_checkout", "theme_checkout_payments", 1),
    ("pct_pos_omnichannel", "theme_pos_omnichannel", 1),
    ("pct_b2b", "theme_b2b", 1),
    ("pct_international", "theme_international", 1),
    ("pct_ai", "theme_ai", 1),
    ("pct_ai_3plus", "theme_ai", 3),
    ("pct_growth", "theme_growth", 1),
    ("pct_local_payments", "theme_local_payments", 1),
    ("pct_localisation", "theme_localisation", 1),
    ("pct_marketplace_xborder", "theme_marketplace_crossborder", 1),
)

PROSPECT_SENTENCES = """
WITH c AS (
    SELECT *, CAST(timezone('UTC', event_start) AS DATE) AS call_date FROM calls
), enriched AS (
    SELECT c.event_id, c.call_date, c.call_sentiment, c.call_disposition,
           r.segment AS rep_segment, r.region AS rep_region, r.motion AS rep_motion,
           CASE WHEN a.account_subregion = 'ANZ' THEN 'ANZ'
                WHEN a.account_subregion = 'Japan' THEN 'Japan'
                WHEN a.account_subregion = 'Greater China' THEN 'Greater China Region'
                WHEN a.account_subregion IN ('SEA', 'India', 'Rest of APAC') THEN 'Rest of Asia'
                ELSE 'Other / Unclassified' END AS apac_subregion,
           CASE WHEN r.segment IN ('Large', 'Enterprise', 'Unicorn') THEN 'large_accounts'
                WHEN r.segment IN ('Large Mid-Mkt', 'Mid-Mkt') THEN 'mid_market'
                WHEN r.segment IN ('Mid-Mkt SMB', 'SMB') THEN 'smb'
                ELSE 'other' END AS segment_bucket,
           o.current_stage_name, o.primary_product_interest,
           CASE WHEN o.primary_product_interest = 'Plus' AND r.motion = 'Acquisition' THEN true
                ELSE false END AS is_plus_acquisition,
           c.transcript_details, c.attendee_details
    FROM c
    JOIN opportunities o ON c.opportunity_id = o.opportunity_id
    JOIN accounts a ON o.account_id = a.account_id
    JOIN user_snapshots s ON o.owner_id = s.user_id AND c.call_date = s.date
    JOIN user_roles r ON s.user_role = r.user_role
    WHERE c.has_transcript AND len(c.transcript_details) > 0
      AND c.call_date >= {start} AND c.call_date < {end}
      AND s.date BETWEEN {start} AND {end}
      AND c.call_duration_minutes >= 5
      AND r.region = 'APAC'
), transcripts AS (
    SELECT e.* EXCLUDE (transcript_details), unnest(e.transcript_details) AS tr FROM enriched e
), sentences AS (
    SELECT t.* EXCLUDE (tr), unnest(t.tr.full_transcript) AS st FROM transcripts t
)
SELECT event_id, call_date, call_sentiment, call_disposition, rep_segment, rep_region, rep_motion,
       apac_subregion, segment_bucket, current_stage_name, primary_product_interest,
       is_plus_acquisition, st.speaker_text AS speaker_text
FROM sentences x
WHERE length(x.st.speaker_text) >= 30
  AND x.st.speaker_email NOT IN (
      SELECT a.attendee_email FROM (SELECT unnest(x.attendee_details) AS a) WHERE a.is_employee)
"""

_KEYS = ("event_id, call_date, call_sentiment, call_disposition, rep_segment, apac_subregion, "
         "segment_bucket, current_stage_name, primary_product_interest, is_plus_acquisition")


def _theme_counts() -> str:
    cols = ",\n       ".join(
        f"count(*) FILTER (WHERE list_contains(matched, '{t}')) AS {t}" for t in THEME_NAMES
    )
    return f"""
WITH ps AS ({PROSPECT_SENTENCES}),
tagged AS (
    SELECT ps.*, (SELECT coalesce(list(l.theme), []) FROM theme_lexicon l
                  WHERE regexp_matches(lower(ps.speaker_text), l.pattern)) AS matched
    FROM ps
)
SELECT {_KEYS},
       {cols}
FROM tagged
GROUP BY {_KEYS}
"""


CALL_THEME_COUNTS = _theme_counts()

CALL_THEMES_STAGED = f"""
SELECT *, CASE WHEN current_stage_name IN ('Pre-Qualified', 'Demonstrate', 'Solution') THEN 'Early-Stage'
               WHEN current_stage_name IN ('Envision', 'Deal Craft') THEN 'Late-Stage'
               WHEN current_stage_name = 'Closed Won' THEN 'Closed Won'
               WHEN current_stage_name = 'Closed Lost' THEN 'Closed Lost'
               ELSE 'Other' END AS stage_group
FROM ({CALL_THEME_COUNTS})
"""


def _share(theme: str, min_hits: int) -> str:
    k = f"count(*) FILTER (WHERE {theme} >= {min_hits})"
    n = "count(DISTINCT event_id)"
    return f"CAST((2000 * {k} + {n}) // (2 * {n}) AS DOUBLE) / 1000.0"


def _theme_prevalence() -> str:
    cols = ",\n       ".join(f"{_share(t, m)} AS {name}" for name, t, m in REPORT_SHARES)
    return f"""
SELECT apac_subregion, stage_group, segment_bucket, count(DISTINCT event_id) AS total_calls,
       {{start}} AS window_start, {{end}} AS window_end,
       {cols}
FROM ({CALL_THEMES_STAGED})
WHERE stage_group IN ('Closed Won', 'Closed Lost') AND apac_subregion <> 'Other / Unclassified'
GROUP BY apac_subregion, stage_group, segment_bucket
"""


THEME_PREVALENCE_REPORT = _theme_prevalence()

OPEN_AND_CLOSED_STAGE_REPORT = f"""
SELECT apac_subregion, stage_group, count(DISTINCT event_id) AS total_calls,
       {_share('theme_cost_tco', 1)} AS pct_cost_tco,
       {_share('theme_procurement_process', 1)} AS pct_procurement,
       {_share('theme_competitive', 1)} AS pct_competitive,
       {_share('theme_integration_tech', 1)} AS pct_integration,
       {_share('theme_risk_concern', 1)} AS pct_risk
FROM ({CALL_THEMES_STAGED})
WHERE stage_group IN ('Early-Stage', 'Late-Stage', 'Closed Won', 'Closed Lost')
  AND apac_subregion <> 'Other / Unclassified'
GROUP BY apac_subregion, stage_group
"""

PLUS_ACQUISITION_REPORT = f"""
SELECT apac_subregion, stage_group, is_plus_acquisition, count(DISTINCT event_id) AS total_calls,
       {_share('theme_cost_tco', 1)} AS pct_cost_tco,
       {_share('theme_integration_tech', 1)} AS pct_integration,
       {_share('theme_customization', 1)} AS pct_customization
FROM ({CALL_THEMES_STAGED})
WHERE stage_group IN ('Closed Won', 'Closed Lost') AND apac_subregion <> 'Other / Unclassified'
GROUP BY apac_subregion, stage_group, is_plus_acquisition
"""

THEME_QUOTES = f"""
SELECT call_date, apac_subregion, current_stage_name, speaker_text
FROM ({PROSPECT_SENTENCES})
WHERE regexp_matches(lower(speaker_text),
      '(?:\\bai\\b|artificial intelligence|machine learning|automat|sidekick|copilot|agentic)')
ORDER BY call_date DESC, apac_subregion ASC NULLS FIRST, current_stage_name ASC NULLS FIRST,
         speaker_text ASC NULLS FIRST
LIMIT 200
"""

STAGE_SEGMENT_MIX = f"""
SELECT apac_subregion, segment_bucket,
       CASE WHEN current_stage_name IN ('Pre-Qualified', 'Demonstrate', 'Solution') THEN 'Early-Stage'
            WHEN current_stage_name IN ('Envision', 'Deal Craft') THEN 'Late-Stage'
            WHEN current_stage_name = 'Closed Won' THEN 'Closed Won'
            WHEN current_stage_name = 'Closed Lost' THEN 'Closed Lost'
            ELSE 'Other' END AS stage_group,
       count(DISTINCT event_id) AS n_calls, count(*) AS n_sentences
FROM ({PROSPECT_SENTENCES})
GROUP BY ALL
"""

BY_NAME = {
    "prospect_sentences": PROSPECT_SENTENCES,
    "call_theme_counts": CALL_THEME_COUNTS,
    "call_themes_staged": CALL_THEMES_STAGED,
    "theme_prevalence_report": THEME_PREVALENCE_REPORT,
    "open_and_closed_stage_report": OPEN_AND_CLOSED_STAGE_REPORT,
    "plus_acquisition_report": PLUS_ACQUISITION_REPORT,
    "theme_quotes": THEME_QUOTES,
    "stage_segment_mix": STAGE_SEGMENT_MIX,
}


# The whole span of the calls table: first UTC call date to the day after the last.
FULL_SPAN_START = "(SELECT min(CAST(timezone('UTC', event_start) AS DATE)) FROM calls)"
FULL_SPAN_END = "(SELECT max(CAST(timezone('UTC', event_start) AS DATE)) + 1 FROM calls)"


def render(sql: str, start: dt.date | None = None, end: dt.date | None = None) -> str:
    """Fill a window into one of the constants above; no dates means the whole span of calls."""
    lo = f"DATE '{start.isoformat()}'" if start else FULL_SPAN_START
    hi = f"DATE '{end.isoformat()}'" if end else FULL_SPAN_END
    return render_exprs(sql, lo, hi)


def render_exprs(sql: str, start_expr: str, end_expr: str) -> str:
    """Fill the window bounds as SQL date expressions."""
    return sql.replace("{start}", f"({start_expr})").replace("{end}", f"({end_expr})")


def render_last_days(sql: str, days: int = 90) -> str:
    """The last ``days`` days of the calls' span (the whole span when shorter)."""
    return render_exprs(sql, f"greatest({FULL_SPAN_START}, {FULL_SPAN_END} - {days})", FULL_SPAN_END)


def render_rolling(sql: str, days: int = 90) -> str:
    """The window of the ``days`` days ending at the end of the calls' span."""
    return render_exprs(sql, f"{FULL_SPAN_END} - {days}", FULL_SPAN_END)


# ---------------------------------------------------------------------------
# Oracles of the derived views. They build on a detail view of the prospect
# sentences that keeps the deal, account, owner and speaker e-mail as well.

PROSPECT_DETAIL = (
    PROSPECT_SENTENCES
    .replace("c.transcript_details, c.attendee_details\n    FROM c",
             "c.transcript_details, c.attendee_details, o.opportunity_id, o.account_id, o.owner_id,\n"
             "           a.account_subregion, c.call_duration_minutes, c.loaded_at\n    FROM c")
    .replace("is_plus_acquisition, st.speaker_text AS speaker_text\nFROM sentences x",
             "is_plus_acquisition, st.speaker_text AS speaker_text, st.speaker_email AS speaker_email,\n"
             "       opportunity_id, account_id, owner_id, account_subregion, call_duration_minutes, loaded_at\n"
             "FROM sentences x")
)

STAGE_GROUP_SQL = """CASE WHEN current_stage_name IN ('Pre-Qualified', 'Demonstrate', 'Solution') THEN 'Early-Stage'
               WHEN current_stage_name IN ('Envision', 'Deal Craft') THEN 'Late-Stage'
               WHEN current_stage_name = 'Closed Won' THEN 'Closed Won'
               WHEN current_stage_name = 'Closed Lost' THEN 'Closed Lost'
               ELSE 'Other' END"""

_THEME_LIST = ", ".join(THEME_NAMES)


def _tagged(source: str) -> str:
    return f"""(SELECT d.*, (SELECT coalesce(list(l.theme ORDER BY l.theme_id), []) FROM theme_lexicon l
                     WHERE regexp_matches(lower(d.speaker_text), l.pattern)) AS matched
    FROM ({source}) d)"""


def _counts_by(extra_keys: str) -> str:
    cols = ",\n       ".join(f"count(*) FILTER (WHERE list_contains(matched, '{t}')) AS {t}" for t in THEME_NAMES)
    keys = _KEYS + (", " + extra_keys if extra_keys else "")
    return f"SELECT {keys},\n       {cols}\nFROM {_tagged(PROSPECT_DETAIL)} GROUP BY {keys}"


def _long_shares(source: str, keys: str, digits: bool = True) -> str:
    k = "count(*) FILTER (WHERE hits >= 1)"
    n = "count(DISTINCT event_id)"
    share = f"CAST((2000 * {k} + {n}) // (2 * {n}) AS DOUBLE) / 1000.0" if digits else f"{k} / {n}"
    return f"""SELECT {keys}, theme, {n} AS total_calls, {share} AS share
FROM (UNPIVOT ({source}) ON {_THEME_LIST} INTO NAME theme VALUE hits)
GROUP BY {keys}, theme"""


STAGED_CLOSED = f"""SELECT * FROM ({CALL_THEMES_STAGED})
WHERE stage_group IN ('Closed Won', 'Closed Lost') AND apac_subregion <> 'Other / Unclassified'"""

STAGED_CLASSIFIED = f"SELECT * FROM ({CALL_THEMES_STAGED}) WHERE apac_subregion <> 'Other / Unclassified'"

THEME_WEEKLY_TREND = _long_shares(
    f"SELECT *, CAST(date_trunc('week', call_date) AS DATE) AS week_start FROM ({STAGED_CLASSIFIED})",
    "week_start, apac_subregion")
THEME_PREVALENCE_BY_SENTIMENT = _long_shares(STAGED_CLOSED, "call_sentiment, stage_group")
THEME_PREVALENCE_BY_PRODUCT = _long_shares(STAGED_CLOSED, "primary_product_interest, stage_group")

THEME_HIT_HISTOGRAM = f"""
WITH long AS (UNPIVOT ({CALL_THEME_COUNTS}) ON {_THEME_LIST} INTO NAME theme VALUE hits),
buckets(bucket, lo, hi) AS (VALUES ('0', 0, 0), ('1', 1, 1), ('2', 2, 2), ('3-4', 3, 4), ('5-9', 5, 9),
                                   ('10+', 10, 1000000000)),
themes AS (SELECT theme FROM theme_lexicon)
SELECT t.theme, b.bucket, count(l.hits) AS n_rows
FROM themes t CROSS JOIN buckets b
LEFT JOIN long l ON l.theme = t.theme AND l.hits BETWEEN b.lo AND b.hi
GROUP BY t.theme, b.bucket
"""

def _entity_profile(entity: str) -> str:
    sums = ", ".join(f"sum({t}) AS {t}" for t in THEME_NAMES)
    return f"""
WITH rows AS ({_counts_by(entity)}),
per_call AS (UNPIVOT (SELECT {entity}, event_id, {sums}
                      FROM rows GROUP BY {entity}, event_id) ON {_THEME_LIST} INTO NAME theme VALUE hits)
SELECT {entity}, theme, count(*) AS n_calls, count(*) FILTER (WHERE hits >= 1) AS calls_raising,
       count(*) FILTER (WHERE hits >= 1) / count(*) AS share
FROM per_call GROUP BY {entity}, theme
"""


ACCOUNT_THEME_PROFILE = _entity_profile("account_id")
OWNER_THEME_PROFILE = _entity_profile("owner_id")

DEAL_THEME_PROFILE = f"""
WITH latest AS (SELECT event_id, arg_max(opportunity_id, loaded_at) AS opportunity_id FROM calls GROUP BY event_id),
rows AS (SELECT c.*, l.opportunity_id FROM ({CALL_THEME_COUNTS}) c JOIN latest l USING (event_id)),
per_call AS (UNPIVOT (SELECT opportunity_id, event_id, {', '.join(f'sum({t}) AS {t}' for t in THEME_NAMES)}
                      FROM rows GROUP BY opportunity_id, event_id) ON {_THEME_LIST} INTO NAME theme VALUE hits)
SELECT opportunity_id, theme, count(*) AS n_calls, count(*) FILTER (WHERE hits >= 1) AS calls_raising,
       CAST(sum(hits) AS BIGINT) AS sentence_hits
FROM per_call GROUP BY opportunity_id, theme
"""

PROSPECT_ENGAGEMENT_PER_CALL = f"""
SELECT event_id, count(*) AS n_sentences, count(DISTINCT speaker_email) AS n_speakers,
       CAST(sum(length(speaker_text)) AS BIGINT) AS total_chars, CAST(max(length(speaker_text)) AS BIGINT) AS longest_chars
FROM ({PROSPECT_DETAIL}) GROUP BY event_id
"""

MULTI_THEME_SENTENCES = f"""
SELECT event_id, call_date, speaker_text, CAST(len(matched) AS INTEGER) AS n_themes, matched AS themes
FROM {_tagged(PROSPECT_DETAIL)} WHERE len(matched) >= 4
"""

QUOTE_SEARCH = f"""
SELECT event_id, call_date, apac_subregion, current_stage_name, rep_segment, speaker_text
FROM ({PROSPECT_DETAIL})
WHERE regexp_matches(lower(speaker_text), '(?:move|moving|switch|switching|migrate|migrating) (?:from|off)')
"""

THEME_QUOTES_PER_THEME = f"""
SELECT theme, CAST(rank AS INTEGER) AS rank, call_date, apac_subregion, current_stage_name, speaker_text FROM (
  SELECT theme, call_date, apac_subregion, current_stage_name, speaker_text,
         row_number() OVER (PARTITION BY theme ORDER BY call_date DESC, apac_subregion ASC NULLS FIRST,
                            current_stage_name ASC NULLS FIRST, speaker_text ASC NULLS FIRST) AS rank
  FROM (SELECT *, unnest(matched) AS theme FROM {_tagged(PROSPECT_DETAIL)})
) WHERE rank <= 20
"""

THEME_TERM_COVERAGE = f"""
WITH t AS (SELECT * FROM {_tagged(PROSPECT_DETAIL)}),
total AS (SELECT count(*) AS n FROM t)
SELECT l.theme_id, l.theme,
       (SELECT count(*) FROM t WHERE list_contains(t.matched, l.theme)) AS n_sentences,
       (SELECT count(DISTINCT event_id) FROM t WHERE list_contains(t.matched, l.theme)) AS n_calls,
       CASE WHEN (SELECT n FROM total) > 0 THEN
            (SELECT count(*) FROM t WHERE list_contains(t.matched, l.theme)) / (SELECT n FROM total) END
         AS share_of_sentences
FROM theme_lexicon l
"""

UNMAPPED_LABEL_VALUES = f"""
WITH d AS (SELECT *, {STAGE_GROUP_SQL} AS stage_group FROM ({PROSPECT_DETAIL}))
SELECT 'subregion' AS mapping, account_subregion AS raw_value, count(*) AS n_sentences,
       count(DISTINCT event_id) AS n_calls FROM d WHERE apac_subregion = 'Other / Unclassified' GROUP BY 2
UNION ALL
SELECT 'segment', rep_segment, count(*), count(DISTINCT event_id) FROM d WHERE segment_bucket = 'other' GROUP BY 2
UNION ALL
SELECT 'stage', current_stage_name, count(*), count(DISTINCT event_id) FROM d WHERE stage_group = 'Other' GROUP BY 2
"""

DAILY_CALL_VOLUME = f"""
WITH per_call AS (SELECT call_date, apac_subregion, event_id, count(*) AS n, max(call_duration_minutes) AS d
                  FROM ({PROSPECT_DETAIL}) GROUP BY ALL)
SELECT call_date, apac_subregion, count(*) AS analysed_calls, CAST(sum(n) AS BIGINT) AS sentences,
       avg(d) AS avg_duration
FROM per_call GROUP BY call_date, apac_subregion
"""

CALLS_VALIDATION_QUARANTINE = """
WITH r AS (
  SELECT event_id, loaded_at, list_filter([
    CASE WHEN event_start IS NULL THEN 'null_start' END,
    CASE WHEN call_duration_minutes IS NULL OR call_duration_minutes < 0 THEN 'bad_duration' END,
    CASE WHEN (has_transcript IS TRUE AND (transcript_details IS NULL OR len(transcript_details) = 0))
           OR (has_transcript IS FALSE AND coalesce(len(transcript_details), 0) > 0) THEN 'flag_mismatch' END,
    CASE WHEN has_transcript IS NULL THEN 'null_flag' END,
    CASE WHEN opportunity_id IS NULL THEN 'no_opportunity' END,
    CASE WHEN attendee_details IS NULL OR len(attendee_details) = 0 THEN 'no_attendees' END,
    CASE WHEN coalesce(len(list_filter(attendee_details,
              lambda a: a.is_employee IS TRUE AND a.attendee_email IS NULL)), 0) > 0 THEN 'null_employee_email' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM calls)
SELECT event_id, loaded_at, reasons FROM r WHERE len(reasons) > 0
"""

OPPORTUNITY_KEY_CONFLICTS = """
SELECT opportunity_id, count(*) AS n_rows, count(DISTINCT current_stage_name) AS n_stages,
       coalesce(list_sort(list(DISTINCT current_stage_name) FILTER (WHERE current_stage_name IS NOT NULL)), [])
         AS stages
FROM opportunities GROUP BY opportunity_id HAVING count(*) >= 2
"""

SNAPSHOT_ROLE_CONFLICTS = """
SELECT date, user_id, list_sort(list(DISTINCT user_role) FILTER (WHERE user_role IS NOT NULL)) AS roles,
       count(*) AS n_rows
FROM user_snapshots GROUP BY date, user_id HAVING count(DISTINCT user_role) >= 2
"""

OWNER_SNAPSHOT_GAPS = """
WITH c AS (SELECT event_id, opportunity_id, CAST(timezone('UTC', event_start) AS DATE) AS call_date FROM calls)
SELECT DISTINCT c.event_id, c.call_date, c.opportunity_id, o.owner_id
FROM c JOIN opportunities o ON c.opportunity_id = o.opportunity_id
WHERE o.owner_id IS NOT NULL AND c.call_date >= {start} AND c.call_date < {end}
  AND NOT EXISTS (SELECT 1 FROM user_snapshots s WHERE s.user_id = o.owner_id AND s.date = c.call_date)
"""

ORPHAN_CALL_DEALS = """
WITH c AS (SELECT event_id, opportunity_id, CAST(timezone('UTC', event_start) AS DATE) AS call_date FROM calls),
o AS (SELECT * FROM c WHERE opportunity_id IS NULL
        OR opportunity_id NOT IN (SELECT opportunity_id FROM opportunities))
SELECT event_id, CASE WHEN bool_or(opportunity_id IS NULL) THEN 'null_id' ELSE 'unknown_id' END AS reason,
       max(call_date) AS call_date
FROM o GROUP BY event_id
"""

LATE_ARRIVAL_SUMMARY = """
WITH r AS (SELECT CAST(timezone('UTC', event_start) AS DATE) AS call_date,
                  CAST(floor((epoch_us(loaded_at) - epoch_us(event_start)) / 86400000000.0) AS BIGINT) AS lag_days
           FROM calls WHERE event_start IS NOT NULL)
SELECT call_date, count(*) AS n_rows, count(*) FILTER (WHERE lag_days >= 2) AS n_late, max(lag_days) AS max_lag_days,
       count(*) FILTER (WHERE lag_days >= 2) / count(*) AS p_late
FROM r GROUP BY call_date
"""

TRANSCRIPT_TEXT_PROFILE = """
WITH s AS (SELECT CAST(timezone('UTC', event_start) AS DATE) AS call_date, unnest(tr.full_transcript) AS st
           FROM (SELECT event_start, unnest(transcript_details) AS tr FROM calls WHERE event_start IS NOT NULL))
SELECT call_date, count(*) AS n_sentences,
       count(*) FILTER (WHERE st.speaker_text IS NULL) AS n_null_text,
       count(*) FILTER (WHERE length(st.speaker_text) < 30) AS n_short,
       count(*) FILTER (WHERE length(st.speaker_text) > 1000) AS n_long,
       count(*) FILTER (WHERE regexp_matches(st.speaker_text, '[^\\x00-\\x7F]')) AS n_non_ascii,
       count(*) FILTER (WHERE st.speaker_text LIKE '%' || chr(13) || '%'
                         OR st.speaker_text LIKE '%' || chr(8232) || '%') AS n_odd_breaks,
       CAST(max(length(st.speaker_text)) AS BIGINT) AS max_chars
FROM s GROUP BY call_date
"""

OWNER_ROLE_INTERVALS = """
WITH d AS (SELECT DISTINCT user_id, user_role, date FROM user_snapshots WHERE user_role IS NOT NULL),
g AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY user_id, user_role ORDER BY date) AS INTEGER) AS grp FROM d)
SELECT user_id, user_role, min(date) AS valid_from, max(date) AS valid_to,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS n_days
FROM g GROUP BY user_id, user_role, grp
"""

OWNER_ROLE_TRANSITIONS = f"""
WITH i AS ({OWNER_ROLE_INTERVALS}),
s AS (SELECT user_id, user_role AS to_role,
             lag(user_role) OVER (PARTITION BY user_id ORDER BY valid_from, user_role) AS from_role FROM i)
SELECT from_role, to_role, count(DISTINCT user_id) AS n_users, count(*) AS n_transitions
FROM s WHERE from_role IS NOT NULL AND from_role <> to_role GROUP BY from_role, to_role
"""


# Calls raising each theme, per sub-region, over the staged counts of all stage groups.
_RAISED = f"""SELECT DISTINCT apac_subregion, event_id, theme
FROM (UNPIVOT ({STAGED_CLASSIFIED}) ON {_THEME_LIST} INTO NAME theme VALUE hits) WHERE hits >= 1"""

THEME_COOCCURRENCE = f"""
WITH raised AS ({_RAISED}),
ids AS (SELECT theme, theme_id FROM theme_lexicon),
tot AS (SELECT apac_subregion, count(DISTINCT event_id) AS total_calls FROM ({STAGED_CLASSIFIED})
        GROUP BY apac_subregion),
per_theme AS (SELECT apac_subregion, theme, count(DISTINCT event_id) AS n FROM raised GROUP BY apac_subregion, theme),
pairs AS (SELECT a.apac_subregion, a.theme AS theme_a, b.theme AS theme_b, count(DISTINCT a.event_id) AS both_calls
          FROM raised a
          JOIN raised b ON a.apac_subregion = b.apac_subregion AND a.event_id = b.event_id
          JOIN ids ia ON ia.theme = a.theme
          JOIN ids ib ON ib.theme = b.theme
          WHERE ia.theme_id < ib.theme_id
          GROUP BY a.apac_subregion, a.theme, b.theme)
SELECT p.apac_subregion, p.theme_a, p.theme_b, p.both_calls, t.total_calls,
       p.both_calls / (na.n + nb.n - p.both_calls) AS jaccard
FROM pairs p
JOIN tot t ON t.apac_subregion = p.apac_subregion
JOIN per_theme na ON na.apac_subregion = p.apac_subregion AND na.theme = p.theme_a
JOIN per_theme nb ON nb.apac_subregion = p.apac_subregion AND nb.theme = p.theme_b
"""

THEME_WIN_LOSS_GAP = f"""
WITH g AS ({_long_shares(STAGED_CLOSED, "apac_subregion, stage_group", digits=False)}),
regions AS (SELECT DISTINCT apac_subregion FROM g),
grid AS (SELECT r.apac_subregion, l.theme FROM regions r JOIN theme_lexicon l ON true)
SELECT x.apac_subregion, x.theme, coalesce(w.total_calls, 0) AS won_calls, coalesce(o.total_calls, 0) AS lost_calls,
       w.share AS won_share, o.share AS lost_share, w.share - o.share AS gap
FROM grid x
LEFT JOIN g w ON w.apac_subregion = x.apac_subregion AND w.theme = x.theme AND w.stage_group = 'Closed Won'
LEFT JOIN g o ON o.apac_subregion = x.apac_subregion AND o.theme = x.theme AND o.stage_group = 'Closed Lost'
"""

# The prospect sentences of every rep region: the region test dropped, the region kept as a key.
_ALL_REGION_SENTENCES = PROSPECT_SENTENCES.replace("\n      AND r.region = 'APAC'", "")
_ALL_REGION_COUNTS = (
    CALL_THEME_COUNTS.replace(PROSPECT_SENTENCES, _ALL_REGION_SENTENCES)
    .replace(f"SELECT {_KEYS},", f"SELECT {_KEYS}, rep_region,")
    .replace(f"GROUP BY {_KEYS}", f"GROUP BY {_KEYS}, rep_region")
)
THEME_PREVALENCE_ALL_REGIONS = _long_shares(
    f"""SELECT *, {STAGE_GROUP_SQL} AS stage_group FROM ({_ALL_REGION_COUNTS})
WHERE {STAGE_GROUP_SQL} IN ('Closed Won', 'Closed Lost') AND apac_subregion <> 'Other / Unclassified'""",
    "rep_region, apac_subregion, stage_group, segment_bucket")


def _monthly_prevalence() -> str:
    cols = ",\n       ".join(f"{_share(t, m)} AS {name}" for name, t, m in REPORT_SHARES)
    return f"""
SELECT month, apac_subregion, stage_group, segment_bucket, count(DISTINCT event_id) AS total_calls,
       month AS window_start, CAST(month + INTERVAL 1 MONTH AS DATE) AS window_end,
       {cols}
FROM (SELECT *, CAST(date_trunc('month', call_date) AS DATE) AS month FROM ({CALL_THEMES_STAGED}))
WHERE stage_group IN ('Closed Won', 'Closed Lost') AND apac_subregion <> 'Other / Unclassified'
GROUP BY month, apac_subregion, stage_group, segment_bucket
"""


MONTHLY_THEME_PREVALENCE = _monthly_prevalence()

CALL_TALK_RATIO = """
WITH w AS (
    SELECT *, CAST(timezone('UTC', event_start) AS DATE) AS call_date FROM calls
    WHERE has_transcript AND len(transcript_details) > 0
      AND CAST(timezone('UTC', event_start) AS DATE) >= {start}
      AND CAST(timezone('UTC', event_start) AS DATE) < {end}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) = 1
), emp AS (
    SELECT event_id, list(a.attendee_email) AS emails
    FROM (SELECT event_id, unnest(attendee_details) AS a FROM w) WHERE a.is_employee GROUP BY event_id
), tr AS (
    SELECT event_id, unnest(transcript_details) AS t FROM w
), st AS (
    SELECT event_id, unnest(t.full_transcript) AS s FROM tr
), tagged AS (
    SELECT st.event_id, length(st.s.speaker_text) AS n,
           coalesce(list_contains(emp.emails, st.s.speaker_email), false) AS is_emp
    FROM st LEFT JOIN emp ON emp.event_id = st.event_id
    WHERE st.s.speaker_text IS NOT NULL
), agg AS (
    SELECT event_id,
           count(*) FILTER (WHERE is_emp) AS employee_sentences,
           count(*) FILTER (WHERE NOT is_emp) AS prospect_sentences,
           coalesce(sum(n) FILTER (WHERE is_emp), 0) AS employee_chars,
           coalesce(sum(n) FILTER (WHERE NOT is_emp), 0) AS prospect_chars
    FROM tagged GROUP BY event_id
)
SELECT w.event_id, w.call_date,
       coalesce(a.employee_sentences, 0) AS employee_sentences,
       coalesce(a.prospect_sentences, 0) AS prospect_sentences,
       CAST(coalesce(a.employee_chars, 0) AS BIGINT) AS employee_chars,
       CAST(coalesce(a.prospect_chars, 0) AS BIGINT) AS prospect_chars,
       CASE WHEN coalesce(a.employee_chars, 0) + coalesce(a.prospect_chars, 0) > 0
            THEN a.employee_chars / (a.employee_chars + a.prospect_chars) END AS employee_share
FROM w LEFT JOIN agg a ON a.event_id = w.event_id
"""

DUPLICATE_TRANSCRIPT_CALLS = """
WITH latest AS (
    SELECT * FROM calls QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) = 1
), el AS (
    SELECT event_id, len(transcript_details) AS n_transcripts, unnest(transcript_details) AS t FROM latest
), per_call AS (
    SELECT event_id, any_value(n_transcripts) AS n_transcripts,
           count(t.full_transcript) AS n_present,
           count(DISTINCT t.full_transcript) AS n_distinct,
           coalesce(sum(len(t.full_transcript)), 0) AS n_sentences
    FROM el GROUP BY event_id
)
SELECT event_id, CAST(n_transcripts AS INTEGER) AS n_transcripts, CAST(n_distinct AS INTEGER) AS n_distinct,
       CAST(n_sentences AS BIGINT) AS n_sentences
FROM per_call WHERE n_present > n_distinct
"""

FIRST_THEME_MENTION_PER_DEAL = f"""
WITH latest AS (
    SELECT event_id, opportunity_id FROM calls
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) = 1
), raised AS (
    SELECT l.opportunity_id, u.event_id, u.call_date, u.theme
    FROM (UNPIVOT ({CALL_THEME_COUNTS}) ON {_THEME_LIST} INTO NAME theme VALUE hits) u
    JOIN latest l ON l.event_id = u.event_id
    WHERE u.hits >= 1
), firsts AS (
    SELECT opportunity_id, theme, min(call_date) AS first_call_date FROM raised GROUP BY opportunity_id, theme
)
SELECT f.opportunity_id, f.theme, f.first_call_date,
       (SELECT min(r.event_id) FROM raised r WHERE r.opportunity_id IS NOT DISTINCT FROM f.opportunity_id
          AND r.theme = f.theme AND r.call_date = f.first_call_date) AS first_event_id,
       (SELECT count(DISTINCT r.event_id) FROM raised r WHERE r.opportunity_id IS NOT DISTINCT FROM f.opportunity_id
          AND r.theme = f.theme) AS n_calls
FROM firsts f
"""

# Per stage group and theme, how often a theme comes back on the deal's next call.
THEME_CARRYOVER = f"""
WITH latest AS (
    SELECT event_id, opportunity_id FROM calls
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) = 1
), staged AS (
    SELECT * FROM ({CALL_THEMES_STAGED}) JOIN latest USING (event_id) WHERE opportunity_id IS NOT NULL
), ordered AS (
    SELECT event_id, lead(event_id) OVER (PARTITION BY opportunity_id ORDER BY min(call_date), event_id) AS next_id
    FROM staged GROUP BY opportunity_id, event_id
), raised AS (
    SELECT event_id, theme, max(hits) >= 1 AS hit
    FROM (UNPIVOT staged ON {_THEME_LIST} INTO NAME theme VALUE hits) GROUP BY event_id, theme
), pairs AS (
    SELECT s.stage_group, a.theme, a.hit AS first_hit, b.hit AS next_hit
    FROM ordered o JOIN (SELECT DISTINCT event_id, stage_group FROM staged) s USING (event_id)
    JOIN raised a ON a.event_id = o.event_id JOIN raised b ON b.event_id = o.next_id AND b.theme = a.theme
)
SELECT stage_group, theme, count(*) FILTER (first_hit) AS n_raised, count(*) FILTER (first_hit AND next_hit) AS n_again,
       count(*) FILTER (first_hit AND next_hit) / nullif(count(*) FILTER (first_hit), 0) AS again_share,
       count(*) FILTER (NOT first_hit) AS n_quiet, count(*) FILTER (NOT first_hit AND next_hit) AS n_new,
       count(*) FILTER (NOT first_hit AND next_hit) / nullif(count(*) FILTER (NOT first_hit), 0) AS new_share
FROM pairs GROUP BY stage_group, theme
"""

# Current window [start, end) against the equally long window before it.
_PREVIOUS_START = "({start} - CAST({end} - {start} AS INTEGER))"
THEME_WINDOW_SHIFT = f"""
WITH s AS (SELECT *, CASE WHEN call_date >= {{start}} THEN 'current' ELSE 'previous' END AS part
           FROM ({STAGED_CLOSED.replace("{start}", _PREVIOUS_START)})),
g AS ({_long_shares("SELECT * FROM s", "apac_subregion, part", digits=False)}),
regions AS (SELECT DISTINCT apac_subregion FROM g),
grid AS (SELECT r.apac_subregion, l.theme FROM regions r JOIN theme_lexicon l ON true)
SELECT x.apac_subregion, x.theme, coalesce(p.total_calls, 0) AS previous_calls, coalesce(c.total_calls, 0) AS current_calls,
       p.share AS previous_share, c.share AS current_share, c.share - p.share AS delta
FROM grid x
LEFT JOIN g p ON p.apac_subregion = x.apac_subregion AND p.theme = x.theme AND p.part = 'previous'
LEFT JOIN g c ON c.apac_subregion = x.apac_subregion AND c.theme = x.theme AND c.part = 'current'
"""

# Each day of [start, end) against the 28 days ending on it.
THEME_ROLLING_28D_SHARE = f"""
WITH s AS (SELECT * FROM ({STAGED_CLASSIFIED.replace("{start}", "({start} - 27)")})),
d AS (SELECT CAST(x AS DATE) AS day
      FROM generate_series(CAST({{start}} AS TIMESTAMP), CAST({{end}} AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)),
j AS (SELECT d.day, s.* FROM d JOIN s ON s.call_date BETWEEN d.day - 27 AND d.day)
{_long_shares("SELECT * FROM j", "day, apac_subregion")}
"""

ASOF_OWNER_ROLE_CONTEXT = """
WITH c AS (
    SELECT DISTINCT event_id, opportunity_id, CAST(timezone('UTC', event_start) AS DATE) AS call_date FROM calls
    WHERE CAST(timezone('UTC', event_start) AS DATE) >= {start} AND CAST(timezone('UTC', event_start) AS DATE) < {end}
), co AS (
    SELECT DISTINCT c.event_id, c.opportunity_id, o.owner_id, c.call_date
    FROM c JOIN opportunities o ON o.opportunity_id = c.opportunity_id WHERE o.owner_id IS NOT NULL
), sd AS (
    SELECT co.*, (SELECT max(s.date) FROM user_snapshots s
                  WHERE s.user_id = co.owner_id AND s.user_role IS NOT NULL
                    AND s.date <= co.call_date AND s.date >= co.call_date - 7) AS snapshot_date
    FROM co
)
SELECT DISTINCT sd.event_id, sd.opportunity_id, sd.owner_id, sd.call_date, sd.snapshot_date, s.user_role,
       CAST(sd.call_date - sd.snapshot_date AS INTEGER) AS lag_days
FROM sd LEFT JOIN user_snapshots s
  ON s.user_id = sd.owner_id AND s.date = sd.snapshot_date AND s.user_role IS NOT NULL
"""

# Call rows passing every call-level rule and join of the prospect sentences.
_QUALIFYING_ROWS = """
SELECT DISTINCT c.event_id, c.loaded_at, c.transcript_details, c.attendee_details
FROM (SELECT *, CAST(timezone('UTC', event_start) AS DATE) AS call_date FROM calls) c
JOIN opportunities o ON c.opportunity_id = o.opportunity_id
JOIN accounts a ON o.account_id = a.account_id
JOIN user_snapshots s ON o.owner_id = s.user_id AND c.call_date = s.date
JOIN user_roles r ON s.user_role = r.user_role
WHERE c.has_transcript AND len(c.transcript_details) > 0
  AND c.call_date >= {start} AND c.call_date < {end}
  AND s.date BETWEEN {start} AND {end}
  AND c.call_duration_minutes >= 5
  AND r.region = 'APAC'
"""

EMPLOYEE_EXCLUSION_EFFECT = f"""
WITH one AS (
    SELECT * FROM ({_QUALIFYING_ROWS}) QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) = 1
), tr AS (
    SELECT event_id, attendee_details, unnest(transcript_details) AS t FROM one
), st AS (
    SELECT event_id, attendee_details, unnest(t.full_transcript) AS s FROM tr
), judged AS (
    SELECT x.event_id, length(x.s.speaker_text) >= 30 AS long_enough,
           coalesce(x.s.speaker_email NOT IN (SELECT a.attendee_email FROM (SELECT unnest(x.attendee_details) AS a)
                                              WHERE a.is_employee), false) AS kept
    FROM st x
), cnt AS (
    SELECT event_id, count(*) FILTER (WHERE long_enough) AS before,
           count(*) FILTER (WHERE long_enough AND kept) AS after
    FROM judged GROUP BY event_id
)
SELECT one.event_id, coalesce(cnt.before, 0) AS before, coalesce(cnt.after, 0) AS after,
       coalesce(cnt.before, 0) - coalesce(cnt.after, 0) AS removed,
       coalesce(len(list_filter(one.attendee_details, lambda a: a.is_employee AND a.attendee_email IS NULL)) > 0,
                false) AS null_email_employee
FROM one LEFT JOIN cnt ON cnt.event_id = one.event_id
"""

_DEAL_PATH = "FROM opportunities o WHERE o.opportunity_id = c.opportunity_id"
_ACCOUNT_PATH = "FROM opportunities o JOIN accounts a ON a.account_id = o.account_id WHERE o.opportunity_id = c.opportunity_id"
_SNAPSHOT_PATH = ("FROM opportunities o JOIN accounts a ON a.account_id = o.account_id "
                  "JOIN user_snapshots s ON s.user_id = o.owner_id AND s.date = c.call_date "
                  "AND s.date BETWEEN {start} AND {end} WHERE o.opportunity_id = c.opportunity_id")
_ROLE_PATH = _SNAPSHOT_PATH.replace(" WHERE ", " JOIN user_roles r ON r.user_role = s.user_role WHERE ")

CALL_FILTER_FUNNEL = f"""
WITH c AS (
    SELECT *, CAST(timezone('UTC', event_start) AS DATE) AS call_date FROM calls
    WHERE CAST(timezone('UTC', event_start) AS DATE) >= {{start}} AND CAST(timezone('UTC', event_start) AS DATE) < {{end}}
), sentences AS (
    SELECT event_id, loaded_at, attendee_details, unnest(t.full_transcript) AS s
    FROM (SELECT event_id, loaded_at, attendee_details, unnest(transcript_details) AS t FROM c)
), long_ones AS (
    SELECT x.event_id, x.loaded_at,
           coalesce(x.s.speaker_email NOT IN (SELECT a.attendee_email FROM (SELECT unnest(x.attendee_details) AS a)
                                              WHERE a.is_employee), false) AS kept
    FROM sentences x WHERE length(x.s.speaker_text) >= 30
), f AS (
    SELECT c.event_id,
           coalesce(c.has_transcript AND len(c.transcript_details) > 0, false) AS s2,
           coalesce(c.call_duration_minutes >= 5, false) AS s3,
           EXISTS (SELECT 1 {_DEAL_PATH}) AS s4,
           EXISTS (SELECT 1 {_ACCOUNT_PATH}) AS s5,
           EXISTS (SELECT 1 {_SNAPSHOT_PATH}) AS s6,
           EXISTS (SELECT 1 {_ROLE_PATH}) AS s7,
           EXISTS (SELECT 1 {_ROLE_PATH} AND r.region = 'APAC') AS s8,
           EXISTS (SELECT 1 FROM long_ones l WHERE l.event_id = c.event_id AND l.loaded_at = c.loaded_at) AS s9,
           EXISTS (SELECT 1 FROM long_ones l WHERE l.event_id = c.event_id AND l.loaded_at = c.loaded_at AND l.kept) AS s10
    FROM c
)
SELECT 1 AS step_no, 'in_window' AS step, count(DISTINCT event_id) AS calls FROM f
UNION ALL SELECT 2, 'transcribed', count(DISTINCT event_id) FILTER (WHERE s2) FROM f
UNION ALL SELECT 3, 'long_enough', count(DISTINCT event_id) FILTER (WHERE s2 AND s3) FROM f
UNION ALL SELECT 4, 'has_deal', count(DISTINCT event_id) FILTER (WHERE s2 AND s3 AND s4) FROM f
UNION ALL SELECT 5, 'has_account', count(DISTINCT event_id) FILTER (WHERE s2 AND s3 AND s5) FROM f
UNION ALL SELECT 6, 'has_owner_snapshot', count(DISTINCT event_id) FILTER (WHERE s2 AND s3 AND s6) FROM f
UNION ALL SELECT 7, 'has_role', count(DISTINCT event_id) FILTER (WHERE s2 AND s3 AND s7) FROM f
UNION ALL SELECT 8, 'apac_role', count(DISTINCT event_id) FILTER (WHERE s2 AND s3 AND s8) FROM f
UNION ALL SELECT 9, 'has_long_sentence', count(DISTINCT event_id) FILTER (WHERE s2 AND s3 AND s8 AND s9) FROM f
UNION ALL SELECT 10, 'has_prospect_sentence', count(DISTINCT event_id) FILTER (WHERE s2 AND s3 AND s8 AND s10) FROM f
"""

# The calls and labels of the prospect-sentence joins and call rules, before any sentence rule.
_ENRICHED_CALLS = (PROSPECT_SENTENCES[:PROSPECT_SENTENCES.index("), transcripts AS (")]
                   + ")\nSELECT DISTINCT event_id, apac_subregion, segment_bucket, current_stage_name FROM enriched")

TALK_RATIO_BY_OUTCOME = f"""
WITH talk AS ({CALL_TALK_RATIO}),
ctx AS (SELECT DISTINCT event_id, apac_subregion, segment_bucket, {STAGE_GROUP_SQL} AS stage_group
        FROM ({_ENRICHED_CALLS}))
SELECT x.apac_subregion, x.segment_bucket, x.stage_group, count(*) AS n_calls,
       avg(t.employee_share) AS avg_employee_share
FROM ctx x JOIN talk t ON t.event_id = x.event_id
WHERE t.employee_share IS NOT NULL AND x.stage_group IN ('Closed Won', 'Closed Lost')
  AND x.apac_subregion <> 'Other / Unclassified'
GROUP BY x.apac_subregion, x.segment_bucket, x.stage_group
"""

# Words: maximal runs of letters or decimal digits of the lower-cased text, three or more long.
TOP_PROSPECT_TERMS = f"""
WITH w AS (
    SELECT apac_subregion, event_id,
           unnest(regexp_split_to_array(lower(speaker_text), '[^\\p{{L}}\\p{{Nd}}]+')) AS word
    FROM ({PROSPECT_SENTENCES})
), c AS (
    SELECT apac_subregion, word, count(*) AS occurrences, count(DISTINCT event_id) AS n_calls
    FROM w WHERE length(word) >= 3 GROUP BY apac_subregion, word
)
SELECT apac_subregion, CAST(rnk AS INTEGER) AS rank, word, occurrences, n_calls
FROM (SELECT *, row_number() OVER (PARTITION BY apac_subregion ORDER BY occurrences DESC, word ASC) AS rnk FROM c)
WHERE rnk <= 50
"""


def _over_calls(sql: str, source: str) -> str:
    """``sql`` with the calls of the prospect sentences read from ``source`` instead of the table."""
    return sql.replace("AS call_date FROM calls\n", f"AS call_date FROM {source} calls\n")


# The flagship with the owner's role as of the latest snapshot day within a week of the call.
_ASOF_JOIN = """    JOIN (SELECT DISTINCT user_id, date, user_role FROM user_snapshots WHERE user_role IS NOT NULL) s
      ON o.owner_id = s.user_id
     AND s.date = (SELECT max(x.date) FROM user_snapshots x
                   WHERE x.user_id = o.owner_id AND x.user_role IS NOT NULL
                     AND x.date <= c.call_date AND x.date >= c.call_date - 7)
"""
THEME_PREVALENCE_ASOF_ROLES = (
    THEME_PREVALENCE_REPORT
    .replace("    JOIN user_snapshots s ON o.owner_id = s.user_id AND c.call_date = s.date\n", _ASOF_JOIN)
    .replace("      AND s.date BETWEEN {start} AND {end}\n", "      AND s.date BETWEEN {start} - 7 AND {end}\n")
)

# The flagship as loaded 30 days (720 hours) before the last load, against the last load.
_LAST_LOAD = "(SELECT max(loaded_at) FROM calls)"
_SHARE_LIST = ", ".join(name for name, _, _ in REPORT_SHARES)


def _loaded_by(cutoff: str) -> str:
    report = _over_calls(THEME_PREVALENCE_REPORT, f"(SELECT * FROM calls WHERE loaded_at <= {cutoff})")
    return f"UNPIVOT ({report}) ON {_SHARE_LIST} INTO NAME column_name VALUE share"


LATE_ROW_REPORT_DRIFT = f"""
WITH a AS ({_loaded_by(f"{_LAST_LOAD} - INTERVAL 720 HOUR")}),
b AS ({_loaded_by(_LAST_LOAD)}),
k AS (SELECT apac_subregion, stage_group, segment_bucket, column_name FROM a
      UNION SELECT apac_subregion, stage_group, segment_bucket, column_name FROM b)
SELECT k.apac_subregion, k.stage_group, k.segment_bucket, k.column_name,
       coalesce(a.total_calls, 0) AS calls_a, coalesce(b.total_calls, 0) AS calls_b,
       a.share AS share_a, b.share AS share_b, b.share - a.share AS delta
FROM k
LEFT JOIN a ON a.apac_subregion = k.apac_subregion AND a.stage_group = k.stage_group
           AND a.segment_bucket = k.segment_bucket AND a.column_name = k.column_name
LEFT JOIN b ON b.apac_subregion = k.apac_subregion AND b.stage_group = k.stage_group
           AND b.segment_bucket = k.segment_bucket AND b.column_name = k.column_name
"""

# What the streaming jobs hold once the stream has been read to its end: the latest
# delivery of each call, among rows landing at most 45 days after the call for the shares.
_LATEST_CALLS = ("(SELECT * FROM calls{where} "
                 "QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) = 1)")

STREAMING_DAILY_THEME_SHARE = _long_shares(
    f"""SELECT * FROM ({_over_calls(STAGED_CLASSIFIED, _LATEST_CALLS.format(
        where=" WHERE loaded_at <= event_start + INTERVAL 1080 HOUR"))})""",
    "call_date, apac_subregion")

STREAMING_QUOTE_FEED = f"""
SELECT event_id, call_date, apac_subregion, current_stage_name, speaker_text
FROM ({_over_calls(PROSPECT_SENTENCES, _LATEST_CALLS.format(where=""))})
WHERE regexp_matches(lower(speaker_text),
      '(?:\\bai\\b|artificial intelligence|machine learning|automat|sidekick|copilot|agentic)')
"""

# The stored per-call table holds exactly the staged counts of its window.
CALL_THEMES_TABLE_WRITE = CALL_THEMES_STAGED

# After a refresh from 30 days (720 hours) before the last load to the last load: the staged
# counts of every call date touched by a row loaded in between.
CALL_THEMES_LATE_REFRESH = f"""
SELECT * FROM ({CALL_THEMES_STAGED})
WHERE call_date IN (SELECT DISTINCT CAST(timezone('UTC', event_start) AS DATE) FROM calls
                    WHERE loaded_at > {_LAST_LOAD} - INTERVAL 720 HOUR AND loaded_at <= {_LAST_LOAD})
"""

STREAMING_CALL_THEME_COUNTS = _over_calls(CALL_THEME_COUNTS, _LATEST_CALLS.format(where=""))

STREAMING_CALL_DEDUP = f"""
SELECT event_id, loaded_at, event_start, opportunity_id, has_transcript,
       CAST(len(transcript_details) AS INTEGER) AS n_transcripts
FROM {_LATEST_CALLS.format(where="")}
"""

CALLS_LATEST_DELIVERY = f"""
SELECT event_id, event_start, call_duration_minutes, has_transcript, transcript_details, attendee_details,
       opportunity_id, call_sentiment, call_disposition, loaded_at
FROM {_LATEST_CALLS.format(where="")}
"""

# Per theme, the words of prospect sentences most associated with it (lift), among words seen in
# at least 25 sentences that the theme's own pattern does not match; 20 per theme.
LEXICON_TERM_SUGGESTIONS = f"""
WITH ps AS (
    SELECT row_number() OVER () AS sid, speaker_text FROM ({PROSPECT_SENTENCES})
), ws AS (
    SELECT DISTINCT sid, word
    FROM (SELECT sid, unnest(regexp_split_to_array(lower(speaker_text), '[^\\p{{L}}\\p{{Nd}}]+')) AS word FROM ps)
    WHERE length(word) >= 3
), tm AS (
    SELECT ps.sid, l.theme FROM ps JOIN theme_lexicon l ON regexp_matches(lower(ps.speaker_text), l.pattern)
), n_all AS (
    SELECT count(*) AS n FROM ps
), n_t AS (
    SELECT theme, count(*) AS n FROM tm GROUP BY theme
), b AS (
    SELECT word, count(*) AS b FROM ws GROUP BY word HAVING count(*) >= 25
), a AS (
    SELECT tm.theme, ws.word, count(*) AS a FROM tm JOIN ws ON ws.sid = tm.sid GROUP BY tm.theme, ws.word
), cand AS (
    SELECT l.theme, b.word, coalesce(a.a, 0) AS a, b.b
    FROM theme_lexicon l JOIN b ON true
    LEFT JOIN a ON a.theme = l.theme AND a.word = b.word
    WHERE NOT regexp_matches(b.word, l.pattern)
), scored AS (
    SELECT c.*, (c.a / t.n) / (c.b / x.n) AS lift FROM cand c JOIN n_t t ON t.theme = c.theme JOIN n_all x ON true
)
SELECT theme, CAST(rnk AS INTEGER) AS rank, word, a, b, lift
FROM (SELECT *, row_number() OVER (PARTITION BY theme ORDER BY lift DESC, word ASC) AS rnk FROM scored)
WHERE rnk <= 20
"""

STAGE_SEGMENT_MIX_ORACLE = STAGE_SEGMENT_MIX

BY_NAME.update({
    "theme_weekly_trend": THEME_WEEKLY_TREND,
    "theme_prevalence_by_sentiment": THEME_PREVALENCE_BY_SENTIMENT,
    "theme_prevalence_by_product": THEME_PREVALENCE_BY_PRODUCT,
    "theme_hit_histogram": THEME_HIT_HISTOGRAM,
    "account_theme_profile": ACCOUNT_THEME_PROFILE,
    "owner_theme_profile": OWNER_THEME_PROFILE,
    "deal_theme_profile": DEAL_THEME_PROFILE,
    "prospect_engagement_per_call": PROSPECT_ENGAGEMENT_PER_CALL,
    "multi_theme_sentences": MULTI_THEME_SENTENCES,
    "quote_search": QUOTE_SEARCH,
    "theme_quotes_per_theme": THEME_QUOTES_PER_THEME,
    "theme_term_coverage": THEME_TERM_COVERAGE,
    "unmapped_label_values": UNMAPPED_LABEL_VALUES,
    "daily_call_volume": DAILY_CALL_VOLUME,
    "calls_validation_quarantine": CALLS_VALIDATION_QUARANTINE,
    "opportunity_key_conflicts": OPPORTUNITY_KEY_CONFLICTS,
    "snapshot_role_conflicts": SNAPSHOT_ROLE_CONFLICTS,
    "owner_snapshot_gaps": OWNER_SNAPSHOT_GAPS,
    "orphan_call_deals": ORPHAN_CALL_DEALS,
    "late_arrival_summary": LATE_ARRIVAL_SUMMARY,
    "transcript_text_profile": TRANSCRIPT_TEXT_PROFILE,
    "owner_role_intervals": OWNER_ROLE_INTERVALS,
    "owner_role_transitions": OWNER_ROLE_TRANSITIONS,
    "theme_cooccurrence": THEME_COOCCURRENCE,
    "theme_win_loss_gap": THEME_WIN_LOSS_GAP,
    "theme_prevalence_all_regions": THEME_PREVALENCE_ALL_REGIONS,
    "monthly_theme_prevalence": MONTHLY_THEME_PREVALENCE,
    "call_talk_ratio": CALL_TALK_RATIO,
    "duplicate_transcript_calls": DUPLICATE_TRANSCRIPT_CALLS,
    "first_theme_mention_per_deal": FIRST_THEME_MENTION_PER_DEAL,
    "theme_rolling_28d_share": THEME_ROLLING_28D_SHARE,
    "asof_owner_role_context": ASOF_OWNER_ROLE_CONTEXT,
    "employee_exclusion_effect": EMPLOYEE_EXCLUSION_EFFECT,
    "call_filter_funnel": CALL_FILTER_FUNNEL,
    "talk_ratio_by_outcome": TALK_RATIO_BY_OUTCOME,
    "top_prospect_terms": TOP_PROSPECT_TERMS,
    "theme_prevalence_asof_roles": THEME_PREVALENCE_ASOF_ROLES,
    "late_row_report_drift": LATE_ROW_REPORT_DRIFT,
    "streaming_daily_theme_share": STREAMING_DAILY_THEME_SHARE,
    "streaming_quote_feed": STREAMING_QUOTE_FEED,
    "call_themes_table_write": CALL_THEMES_TABLE_WRITE,
    "call_themes_late_refresh": CALL_THEMES_LATE_REFRESH,
    "streaming_call_theme_counts": STREAMING_CALL_THEME_COUNTS,
    "streaming_call_dedup": STREAMING_CALL_DEDUP,
    "calls_latest_delivery": CALLS_LATEST_DELIVERY,
    "lexicon_term_suggestions": LEXICON_TERM_SUGGESTIONS,
})


def report_as_loaded(before: str = "") -> str:
    """The flagship report over each call's latest delivery, of the rows that meet the condition ``before``."""
    return _over_calls(THEME_PREVALENCE_REPORT, _LATEST_CALLS.format(where=before and f" WHERE {before}"))


_INDEXED_QUOTES = _over_calls(PROSPECT_SENTENCES, _LATEST_CALLS.format(where=""))
QUOTE_INDEX = f"""
SELECT pattern, event_id, call_date, apac_subregion, current_stage_name, rep_segment, speaker_text
FROM ({_INDEXED_QUOTES}) JOIN (SELECT unnest(['black friday', 'net.?(?:30|60|90)', 'japanese|mandarin', '\\bai\\b']) AS pattern)
ON regexp_matches(lower(speaker_text), pattern)
"""

#: Kaplan-Meier estimate of the share of deals that have raised a theme by a day.
TIME_TO_FIRST_THEME = f"""
WITH latest AS (
    SELECT event_id, opportunity_id FROM calls
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) = 1
), staged AS (
    SELECT * FROM ({CALL_THEMES_STAGED}) JOIN latest USING (event_id) WHERE opportunity_id IS NOT NULL
), raised AS (
    SELECT opportunity_id, event_id, theme, min(call_date) AS day, max(hits) >= 1 AS hit
    FROM (UNPIVOT staged ON {_THEME_LIST} INTO NAME theme VALUE hits) GROUP BY ALL
), deals AS (
    SELECT opportunity_id, theme, min(day) FILTER (hit) IS NOT NULL AS seen,
           coalesce(min(day) FILTER (hit), max(day)) - min(day) AS days
    FROM raised GROUP BY ALL
), moments AS (
    SELECT a.theme, a.days AS day, count(*) AS n_followed, count(*) FILTER (b.seen AND b.days = a.days) AS n_first
    FROM (SELECT DISTINCT theme, days FROM deals WHERE seen) a JOIN deals b ON b.theme = a.theme AND b.days >= a.days
    GROUP BY ALL
)
SELECT theme, day::INTEGER AS day, n_followed, n_first,
       1 - coalesce(product(1 - n_first / n_followed) OVER (PARTITION BY theme ORDER BY day), 1) AS share_by_day
FROM moments
"""

#: Accounts that raised each theme in the 90 days before each day, counted exactly.
THEME_ACCOUNT_REACH = f"""
WITH s AS (
    SELECT DISTINCT call_date, apac_subregion, account_id, theme
    FROM (UNPIVOT ({_counts_by("account_id").replace("{start}", "({start} - 90)")}) ON {_THEME_LIST} INTO NAME theme VALUE hits)
    WHERE hits >= 1 AND apac_subregion <> 'Other / Unclassified'
), d AS (
    SELECT CAST(x AS DATE) AS day
    FROM generate_series(CAST({{start}} AS TIMESTAMP), CAST({{end}} AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)
)
SELECT day, apac_subregion, theme, count(DISTINCT account_id) AS accounts
FROM d JOIN s ON s.call_date >= d.day - 90 AND s.call_date < d.day GROUP BY ALL
"""
