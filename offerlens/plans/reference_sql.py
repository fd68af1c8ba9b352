"""Reference SQL for the relational jobs, written independently of the Spark plans.

Each constant computes what the job of the same name returns, over the raw
tables registered as views under their own names (offer_catalog,
account_profiles, offer_events, event_drops). The claim matching is stated
with window functions, and the overlap count as a plain self-join, so the test
that compares them with the Spark jobs also checks the sweep.
"""

# Shared building blocks ------------------------------------------------------

EVENTS_CTE = """
events AS (
    SELECT DISTINCT
        event_id AS transaction_id, account_id, event, time_since_test_start,
        coalesce(value."offer id", value.offer_id) AS offer_id,
        value.amount AS transaction_amount, value.reward AS offer_reward,
        CAST(logged_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS logged_at
    FROM offer_events
)"""

OFFERS_CTE = """
offers AS (
    SELECT DISTINCT id AS offer_id, offer_type, duration, min_value, discount_value,
        CASE WHEN channels IS NULL THEN NULL ELSE CAST(list_contains(channels, 'web') AS INTEGER) END AS web_channel,
        CASE WHEN channels IS NULL THEN NULL ELSE CAST(list_contains(channels, 'mobile') AS INTEGER) END AS mobile_channel,
        CASE WHEN channels IS NULL THEN NULL ELSE CAST(list_contains(channels, 'email') AS INTEGER) END AS email_channel,
        CASE WHEN channels IS NULL THEN NULL ELSE CAST(list_contains(channels, 'social') AS INTEGER) END AS social_channel
    FROM offer_catalog
)"""

PROFILES_CTE = """
profiles AS (
    SELECT DISTINCT id AS account_id,
        CASE WHEN age = 118 THEN NULL ELSE age END AS age,
        credit_card_limit, gender,
        CASE WHEN regexp_full_match(registered_on, '[0-9]{8}')
             THEN CAST(DATE '2019-01-01' - CAST(try_strptime(registered_on, '%Y%m%d') AS DATE) AS INTEGER)
        END AS account_age
    FROM account_profiles
)"""

LIFECYCLE_CTE = (
    EVENTS_CTE
    + ","
    + OFFERS_CTE
    + """,
timeline AS (
    SELECT e.account_id, e.offer_id, e.transaction_id AS tid, e.time_since_test_start AS t,
        CASE WHEN e.event = 'offer received' THEN 0 ELSE 1 END AS kind,
        CASE WHEN e.event = 'offer received' THEN e.time_since_test_start + o.duration END AS ended_at,
        CASE WHEN e.event = 'offer viewed' THEN 1 ELSE 0 END AS is_v,
        CASE WHEN e.event = 'offer completed' THEN 1 ELSE 0 END AS is_c
    FROM events e JOIN offers o USING (offer_id)
    WHERE e.event IN ('offer received', 'offer viewed', 'offer completed')
      AND e.account_id IS NOT NULL AND e.offer_id IS NOT NULL
),
depths AS (
    SELECT *,
        sum(CASE WHEN kind = 0 THEN 1 WHEN is_v = 1 THEN -1 ELSE 0 END) OVER w AS dv,
        sum(CASE WHEN kind = 0 THEN 1 WHEN is_c = 1 THEN -1 ELSE 0 END) OVER w AS dc
    FROM timeline
    WINDOW w AS (PARTITION BY account_id, offer_id ORDER BY t, kind, tid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
levels AS (
    SELECT *,
        CASE WHEN kind = 0 THEN dv WHEN is_v = 1 THEN dv + 1 END AS lv,
        CASE WHEN kind = 0 THEN dc WHEN is_c = 1 THEN dc + 1 END AS lc
    FROM depths
),
nexts AS (
    SELECT *,
        lead(is_v) OVER wv AS nv_is, lead(t) OVER wv AS nv_t, lead(tid) OVER wv AS nv_id,
        lead(is_c) OVER wc AS nc_is, lead(t) OVER wc AS nc_t, lead(tid) OVER wc AS nc_id
    FROM levels
    WINDOW wv AS (PARTITION BY account_id, offer_id, lv ORDER BY t, kind, tid),
           wc AS (PARTITION BY account_id, offer_id, lc ORDER BY t, kind, tid)
),
claims AS (
    SELECT account_id, tid AS transaction_id, offer_id, t AS received_at, ended_at,
        CASE WHEN nv_is = 1 AND nv_t <= ended_at THEN nv_id END AS view_transaction_id,
        CASE WHEN nv_is = 1 AND nv_t <= ended_at THEN nv_t END AS viewed_at,
        CASE WHEN nc_is = 1 AND nc_t <= ended_at THEN nc_id END AS comp_transaction_id,
        CASE WHEN nc_is = 1 AND nc_t <= ended_at THEN nc_t END AS completed_at
    FROM nexts WHERE kind = 0
),
periods AS (
    SELECT *, CASE WHEN completed_at IS NOT NULL AND completed_at < ended_at THEN completed_at ELSE ended_at END AS active_end
    FROM claims
),
overlap_n AS (
    SELECT a.transaction_id, count(b.transaction_id) AS n
    FROM periods a LEFT JOIN periods b
      ON a.account_id = b.account_id AND a.transaction_id <> b.transaction_id
     AND a.received_at < b.active_end AND a.active_end > b.received_at
    GROUP BY a.transaction_id
),
lifecycle AS (
    SELECT p.account_id, p.transaction_id, p.offer_id, p.received_at, p.ended_at,
        p.view_transaction_id, p.viewed_at, p.comp_transaction_id, p.completed_at,
        CAST(o.n AS BIGINT) AS n_overlapping_offers, p.active_end
    FROM periods p JOIN overlap_n o USING (transaction_id)
),
gaps AS (
    SELECT *,
        least(ended_at, coalesce(completed_at, ended_at), 29.0) AS offer_ended_at,
        lead(viewed_at) OVER (PARTITION BY account_id ORDER BY received_at, transaction_id) AS next_viewed_at
    FROM lifecycle
),
treated AS (
    SELECT account_id, transaction_id, TRUE AS is_offer, offer_ended_at
    FROM gaps
    WHERE viewed_at IS NOT NULL AND n_overlapping_offers = 0
      AND coalesce(next_viewed_at, 29.0) - offer_ended_at >= 4
),
control AS (
    SELECT account_id, transaction_id, FALSE AS is_offer, 0.0 AS offer_ended_at
    FROM events e
    WHERE account_id IS NOT NULL AND time_since_test_start < 5
      AND account_id NOT IN (
          SELECT account_id FROM events
          WHERE account_id IS NOT NULL AND time_since_test_start < 5 AND contains(event, 'offer'))
)"""
)

# Clean inputs ------------------------------------------------------------------

PREPARE_OFFERS = f"WITH {OFFERS_CTE[1:]} SELECT * FROM offers"

PREPARE_PROFILES = f"WITH {PROFILES_CTE[1:]} SELECT * FROM profiles"

PREPARE_EVENTS = f"WITH {EVENTS_CTE[1:]} SELECT * FROM events"

# Lifecycle and cohorts -------------------------------------------------------------

OFFER_LIFECYCLE = f"""WITH {LIFECYCLE_CTE[1:]}
SELECT account_id, transaction_id, offer_id, received_at, ended_at, view_transaction_id, viewed_at,
       comp_transaction_id, completed_at, n_overlapping_offers
FROM lifecycle"""

NEXT_VIEW_GAP = f"""WITH {LIFECYCLE_CTE[1:]}
SELECT account_id, transaction_id, offer_ended_at, next_viewed_at,
       coalesce(next_viewed_at, 29.0) - offer_ended_at AS days_between
FROM gaps"""

TREATED_COHORT = f"WITH {LIFECYCLE_CTE[1:]} SELECT * FROM treated"

CONTROL_COHORT = f"WITH {LIFECYCLE_CTE[1:]} SELECT * FROM control"

FORWARD_SPEND = f"""WITH {LIFECYCLE_CTE[1:]},
rows_ AS (SELECT * FROM treated UNION ALL SELECT * FROM control),
spend AS (
    SELECT r.transaction_id, count(p.transaction_id) AS purchases,
           sum(CAST(p.transaction_amount AS DECIMAL(18, 2))) AS target
    FROM rows_ r JOIN events p
      ON p.account_id = r.account_id AND p.event = 'transaction'
     AND p.time_since_test_start BETWEEN r.offer_ended_at AND r.offer_ended_at + 4
    GROUP BY r.transaction_id
)
SELECT r.transaction_id, r.account_id, r.is_offer, r.offer_ended_at,
       CAST(coalesce(s.purchases, 0) AS BIGINT) AS purchases,
       CAST(coalesce(s.target, 0) AS DOUBLE) AS target
FROM rows_ r LEFT JOIN spend s USING (transaction_id)"""

EXPIRY_BODY = """
SELECT transaction_id, account_id, event, offer_id, time_since_test_start FROM events
UNION ALL
SELECT e.transaction_id, e.account_id, 'offer end', e.offer_id, e.time_since_test_start + o.duration
FROM events e LEFT JOIN offers o USING (offer_id)
WHERE e.event = 'offer received'"""

EXPIRY_EVENTS = f"WITH {EVENTS_CTE[1:]}, {OFFERS_CTE[1:]} {EXPIRY_BODY}"

DAILY_SPINE = f"""WITH {EVENTS_CTE[1:]}, {OFFERS_CTE[1:]},
expiries AS ({EXPIRY_BODY}),
counts AS (
    SELECT account_id, CAST(floor(time_since_test_start) AS BIGINT) AS day,
        count(*) FILTER (WHERE event = 'offer received') AS offer_received,
        count(*) FILTER (WHERE event = 'offer end') AS offer_end
    FROM expiries WHERE account_id IS NOT NULL AND time_since_test_start IS NOT NULL
    GROUP BY ALL
),
spine AS (
    SELECT DISTINCT p.id AS account_id, CAST(d.day AS BIGINT) AS day
    FROM account_profiles p CROSS JOIN range(0, 30) AS d(day)
),
filled AS (
    SELECT coalesce(s.account_id, c.account_id) AS account_id, coalesce(s.day, c.day) AS day,
        CAST(coalesce(c.offer_received, 0) AS BIGINT) AS offer_received,
        CAST(coalesce(c.offer_end, 0) AS BIGINT) AS offer_end
    FROM spine s FULL JOIN counts c ON s.account_id = c.account_id AND s.day = c.day
)
SELECT *, CAST(sum(offer_received - offer_end) OVER (PARTITION BY account_id ORDER BY day
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n_offers
FROM filled"""

PEAK_CONCURRENCY = f"""WITH spine AS ({DAILY_SPINE}),
peaks AS (SELECT account_id, max(n_offers) AS max_n_offers FROM spine GROUP BY account_id)
SELECT max_n_offers, count(*) AS accounts FROM peaks GROUP BY max_n_offers"""

OVERLAP_PAIRS = f"""WITH {LIFECYCLE_CTE[1:]}
SELECT a.account_id, a.transaction_id, b.transaction_id AS other_transaction_id,
       greatest(a.received_at, b.received_at) AS overlap_start, least(a.active_end, b.active_end) AS overlap_end
FROM lifecycle a JOIN lifecycle b
  ON a.account_id = b.account_id AND a.transaction_id <> b.transaction_id
 AND a.received_at < b.active_end AND a.active_end > b.received_at"""

# Profile and log audits ----------------------------------------------------------

OFFER_KEY_COVERAGE = f"""WITH {EVENTS_CTE[1:]},
l AS (SELECT DISTINCT offer_id FROM events WHERE offer_id IS NOT NULL),
c AS (SELECT DISTINCT id AS offer_id FROM offer_catalog)
SELECT count(*) AS offer_ids, count(l.offer_id) AS in_events, count(c.offer_id) AS in_catalog,
       count(*) FILTER (WHERE l.offer_id IS NOT NULL AND c.offer_id IS NOT NULL) AS in_both
FROM l FULL JOIN c ON l.offer_id = c.offer_id"""

ACCOUNT_KEY_COVERAGE = """WITH
l AS (SELECT DISTINCT account_id FROM offer_events WHERE account_id IS NOT NULL),
p AS (SELECT DISTINCT id AS account_id FROM account_profiles)
SELECT count(*) AS account_ids, count(l.account_id) AS in_events, count(p.account_id) AS in_profiles,
       count(*) FILTER (WHERE l.account_id IS NOT NULL AND p.account_id IS NOT NULL) AS in_both
FROM l FULL JOIN p ON l.account_id = p.account_id"""

REGISTRATION_RANGE = """WITH d AS (
    SELECT CASE WHEN regexp_full_match(registered_on, '[0-9]{8}')
                THEN CAST(try_strptime(registered_on, '%Y%m%d') AS DATE) END AS r
    FROM account_profiles)
SELECT min(r) AS first_registered, max(r) AS last_registered FROM d"""

AGE_COUNTS = """WITH p AS (SELECT DISTINCT * FROM account_profiles),
c AS (SELECT age, count(*) AS profiles FROM p GROUP BY age)
SELECT age, profiles, row_number() OVER (ORDER BY age ASC NULLS FIRST) AS position FROM c"""

GENDER_COUNTS = """WITH p AS (SELECT DISTINCT * FROM account_profiles)
SELECT gender, count(*) AS profiles FROM p GROUP BY gender"""

MISSINGNESS_PATTERNS = """WITH p AS (SELECT DISTINCT * FROM account_profiles)
SELECT age = 118 AS age_unknown, credit_card_limit IS NULL AS limit_missing, gender IS NULL AS gender_missing,
       count(*) AS profiles
FROM p GROUP BY ALL"""

PROFILE_QUALITY_REPORT = """WITH p AS (SELECT DISTINCT * FROM account_profiles),
d AS (SELECT *, CASE WHEN regexp_full_match(registered_on, '[0-9]{8}')
                     THEN CAST(try_strptime(registered_on, '%Y%m%d') AS DATE) END AS r FROM p),
seen AS (SELECT DISTINCT account_id FROM offer_events WHERE account_id IS NOT NULL)
SELECT 'repeated_row' AS problem, (SELECT count(*) FROM account_profiles) - (SELECT count(*) FROM p) AS rows
UNION ALL SELECT 'unknown_age', count(*) FILTER (WHERE age = 118) FROM d
UNION ALL SELECT 'null_age', count(*) FILTER (WHERE age IS NULL) FROM d
UNION ALL SELECT 'null_limit', count(*) FILTER (WHERE credit_card_limit IS NULL) FROM d
UNION ALL SELECT 'missing_gender', count(*) FILTER (WHERE gender IS NULL OR gender = '') FROM d
UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE r IS NULL) FROM d
UNION ALL SELECT 'future_date', count(*) FILTER (WHERE r > DATE '2019-01-01') FROM d
UNION ALL SELECT 'no_events', count(*) FILTER (WHERE id NOT IN (SELECT account_id FROM seen)) FROM d"""

EVENT_QUALITY_REPORT = """WITH d AS (SELECT DISTINCT * FROM offer_events),
c AS (SELECT DISTINCT id FROM offer_catalog)
SELECT 'repeated_delivery' AS problem, (SELECT count(*) FROM offer_events) - (SELECT count(*) FROM d) AS rows
UNION ALL SELECT 'null_account', count(*) FILTER (WHERE account_id IS NULL) FROM d
UNION ALL SELECT 'unknown_kind',
    count(*) FILTER (WHERE event NOT IN ('offer received', 'offer viewed', 'offer completed', 'transaction')) FROM d
UNION ALL SELECT 'unknown_offer', count(*) FILTER (WHERE coalesce(value."offer id", value.offer_id) IS NOT NULL
    AND coalesce(value."offer id", value.offer_id) NOT IN (SELECT id FROM c)) FROM d
UNION ALL SELECT 'conflicting_offer_keys', count(*) FILTER (WHERE value."offer id" IS NOT NULL
    AND value.offer_id IS NOT NULL AND value."offer id" <> value.offer_id) FROM d
UNION ALL SELECT 'null_amount_purchase', count(*) FILTER (WHERE event = 'transaction' AND value.amount IS NULL) FROM d
UNION ALL SELECT 'logged_late', count(*) FILTER (WHERE
    (epoch_us(logged_at) / 1e6 - (1546300800 + time_since_test_start * 86400)) / 3600 > 1) FROM d"""

LATE_ARRIVALS = f"""WITH {EVENTS_CTE[1:]},
x AS (SELECT *, (epoch_us(logged_at) / 1e6 - (1546300800 + time_since_test_start * 86400)) / 3600.0 AS delay
      FROM events)
SELECT CAST(floor(time_since_test_start) AS BIGINT) AS day, count(*) AS events,
       count(*) FILTER (WHERE delay > 1) AS late_events, max(delay) AS max_delay_hours
FROM x GROUP BY ALL"""

ACCOUNT_ACTIVITY = f"""WITH {EVENTS_CTE[1:]}
SELECT account_id, count(*) AS events, min(time_since_test_start) AS first_time,
       max(time_since_test_start) AS last_time
FROM events GROUP BY account_id"""

ACCOUNT_DAILY_SPEND = f"""WITH {EVENTS_CTE[1:]},
p AS (SELECT * FROM events WHERE event = 'transaction' AND account_id IS NOT NULL),
a AS (SELECT DISTINCT account_id FROM p),
d AS (SELECT account_id, CAST(floor(time_since_test_start) AS INTEGER) AS day, count(*) AS purchases,
             sum(CAST(transaction_amount AS DECIMAL(18, 2))) AS spend
      FROM p GROUP BY ALL)
SELECT a.account_id, CAST(g.day AS INTEGER) AS day, CAST(coalesce(d.purchases, 0) AS BIGINT) AS purchases,
       CAST(coalesce(d.spend, 0) AS DOUBLE) AS spend
FROM a CROSS JOIN range(0, 30) AS g(day)
LEFT JOIN d ON d.account_id = a.account_id AND d.day = g.day"""

OFFERS_PER_ACCOUNT = f"""WITH {EVENTS_CTE[1:]},
r AS (SELECT account_id, count(*) AS n_offers FROM events
      WHERE event = 'offer received' AND account_id IS NOT NULL GROUP BY account_id)
SELECT n_offers, count(*) AS accounts FROM r GROUP BY n_offers"""

ORDERED_CATALOGUE = """WITH d AS (SELECT DISTINCT * FROM offer_catalog)
SELECT row_number() OVER (ORDER BY offer_type, channels ASC NULLS FIRST, id) AS position,
       id AS offer_id, offer_type, channels, duration, min_value, discount_value
FROM d"""

SPEND_PERCENTILE = f"""WITH {EVENTS_CTE[1:]},
s AS (SELECT account_id, CAST(round(sum(CAST(transaction_amount AS DECIMAL(18, 2))), 2) AS DOUBLE) AS spend
      FROM events WHERE event = 'transaction' AND account_id IS NOT NULL AND transaction_amount IS NOT NULL
      GROUP BY account_id)
SELECT account_id, spend,
       (rank() OVER (ORDER BY spend DESC) + (count(*) OVER (PARTITION BY spend) - 1) / 2.0)
       / count(*) OVER () AS pct_population
FROM s"""

RANK_CORRELATION = f"""WITH {EVENTS_CTE[1:]}, {PROFILES_CTE[1:]},
s AS (SELECT account_id, CAST(round(sum(CAST(transaction_amount AS DECIMAL(18, 2))), 2) AS DOUBLE) AS spend
      FROM events WHERE event = 'transaction' AND account_id IS NOT NULL AND transaction_amount IS NOT NULL
      GROUP BY account_id),
j AS (SELECT s.spend, p.credit_card_limit FROM s JOIN profiles p USING (account_id)
      WHERE p.credit_card_limit IS NOT NULL),
r AS (SELECT rank() OVER (ORDER BY spend) + (count(*) OVER (PARTITION BY spend) - 1) / 2.0 AS rs,
             rank() OVER (ORDER BY credit_card_limit) + (count(*) OVER (PARTITION BY credit_card_limit) - 1) / 2.0 AS rl
      FROM j)
SELECT count(*) AS accounts, CASE WHEN var_pop(rs) > 0 AND var_pop(rl) > 0 THEN corr(rs, rl) END AS spearman FROM r"""

# Lifecycle reports ----------------------------------------------------------------

UNMATCHED_BODY = """
SELECT transaction_id, account_id, event, offer_id, time_since_test_start FROM events e
WHERE (event = 'offer viewed' AND transaction_id NOT IN
          (SELECT view_transaction_id FROM lifecycle WHERE view_transaction_id IS NOT NULL))
   OR (event = 'offer completed' AND transaction_id NOT IN
          (SELECT comp_transaction_id FROM lifecycle WHERE comp_transaction_id IS NOT NULL))"""

UNMATCHED_EVENTS = f"WITH {LIFECYCLE_CTE[1:]} {UNMATCHED_BODY}"

ATTRIBUTION_LOSS = f"""WITH {LIFECYCLE_CTE[1:]},
lost AS ({UNMATCHED_BODY}),
k AS (SELECT event, count(*) AS events FROM events WHERE event <> 'transaction' GROUP BY event),
u AS (SELECT event, count(*) AS n FROM lost GROUP BY event)
SELECT k.event, k.events, CAST(coalesce(u.n, 0) AS BIGINT) AS unmatched,
       coalesce(u.n, 0) / (SELECT count(*) FROM events WHERE event = 'offer received') AS share
FROM k LEFT JOIN u USING (event)"""

LIFECYCLE_FUNNEL = f"""WITH {LIFECYCLE_CTE[1:]}
SELECT received_at IS NULL AS received_missing, viewed_at IS NULL AS viewed_missing,
       completed_at IS NULL AS completed_missing, count(*) AS receipts,
       count(*) / (SELECT count(*) FROM lifecycle) AS share,
       count(*) / (SELECT count(*) FROM lifecycle) * 1.0 AS adjusted_share
FROM lifecycle GROUP BY ALL"""

OVERLAP_DISTRIBUTION = f"""WITH {LIFECYCLE_CTE[1:]}
SELECT n_overlapping_offers, count(*) AS receipts,
       round(count(*) / (SELECT count(*) FROM lifecycle), 4) AS share
FROM lifecycle GROUP BY n_overlapping_offers"""

GAP_SURVIVAL = f"""WITH {LIFECYCLE_CTE[1:]},
g AS (SELECT coalesce(next_viewed_at, 29.0) - offer_ended_at AS days_between, count(*) AS receipts
      FROM gaps WHERE n_overlapping_offers = 0 GROUP BY 1)
SELECT days_between, receipts,
       CAST(sum(receipts) OVER (ORDER BY days_between DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS cumulative,
       sum(receipts) OVER (ORDER BY days_between DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / (SELECT count(*) FROM lifecycle) AS share
FROM g"""

OFFER_FUNNEL_BY_OFFER = f"""WITH {LIFECYCLE_CTE[1:]},
f AS (SELECT offer_id, count(*) AS receipts, count(viewed_at) AS viewed, count(completed_at) AS completed
      FROM lifecycle GROUP BY offer_id)
SELECT o.offer_id, o.offer_type, coalesce(f.receipts, 0) AS receipts, coalesce(f.viewed, 0) AS viewed,
       coalesce(f.completed, 0) AS completed,
       CASE WHEN coalesce(f.receipts, 0) > 0 THEN f.viewed / f.receipts END AS view_rate,
       CASE WHEN coalesce(f.receipts, 0) > 0 THEN f.completed / f.receipts END AS completion_rate
FROM offers o LEFT JOIN f USING (offer_id)"""

CHANNEL_FUNNEL = f"""WITH {LIFECYCLE_CTE[1:]},
per AS (
    SELECT c.channel, l.account_id, l.viewed_at
    FROM lifecycle l JOIN offers o USING (offer_id)
    JOIN (VALUES ('web'), ('mobile'), ('email'), ('social')) AS c(channel)
      ON (c.channel = 'web' AND o.web_channel = 1) OR (c.channel = 'mobile' AND o.mobile_channel = 1)
      OR (c.channel = 'email' AND o.email_channel = 1) OR (c.channel = 'social' AND o.social_channel = 1)
),
agg AS (SELECT channel, count(*) AS receipts, count(DISTINCT account_id) AS accounts, count(viewed_at) AS viewed
        FROM per GROUP BY channel)
SELECT c.channel, coalesce(a.receipts, 0) AS receipts, coalesce(a.accounts, 0) AS accounts,
       coalesce(a.viewed, 0) AS viewed,
       CASE WHEN coalesce(a.receipts, 0) > 0 THEN a.viewed / a.receipts END AS view_rate
FROM (VALUES ('web'), ('mobile'), ('email'), ('social')) AS c(channel) LEFT JOIN agg a USING (channel)"""

DUPLICATE_EVENTS = """SELECT event_id, count(*) AS deliveries,
       count(DISTINCT (account_id, event, time_since_test_start, value, logged_at)) = 1 AS identical,
       CAST(min(logged_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_logged_at
FROM offer_events GROUP BY event_id HAVING count(*) > 1"""

# Query name -> reference SQL.
BY_QUERY = {
    "prepare_offers": PREPARE_OFFERS,
    "prepare_profiles": PREPARE_PROFILES,
    "prepare_events": PREPARE_EVENTS,
    "offer_lifecycle": OFFER_LIFECYCLE,
    "next_view_gap": NEXT_VIEW_GAP,
    "treated_cohort": TREATED_COHORT,
    "control_cohort": CONTROL_COHORT,
    "forward_spend": FORWARD_SPEND,
    "expiry_events": EXPIRY_EVENTS,
    "daily_spine": DAILY_SPINE,
    "peak_concurrency": PEAK_CONCURRENCY,
    "overlap_pairs": OVERLAP_PAIRS,
    "offer_key_coverage": OFFER_KEY_COVERAGE,
    "account_key_coverage": ACCOUNT_KEY_COVERAGE,
    "registration_range": REGISTRATION_RANGE,
    "age_counts": AGE_COUNTS,
    "gender_counts": GENDER_COUNTS,
    "missingness_patterns": MISSINGNESS_PATTERNS,
    "profile_quality_report": PROFILE_QUALITY_REPORT,
    "event_quality_report": EVENT_QUALITY_REPORT,
    "duplicate_events": DUPLICATE_EVENTS,
    "late_arrivals": LATE_ARRIVALS,
    "account_activity": ACCOUNT_ACTIVITY,
    "account_daily_spend": ACCOUNT_DAILY_SPEND,
    "offers_per_account": OFFERS_PER_ACCOUNT,
    "ordered_catalogue": ORDERED_CATALOGUE,
    "spend_percentile": SPEND_PERCENTILE,
    "rank_correlation": RANK_CORRELATION,
    "unmatched_events": UNMATCHED_EVENTS,
    "attribution_loss": ATTRIBUTION_LOSS,
    "lifecycle_funnel": LIFECYCLE_FUNNEL,
    "overlap_distribution": OVERLAP_DISTRIBUTION,
    "gap_survival": GAP_SURVIVAL,
    "offer_funnel_by_offer": OFFER_FUNNEL_BY_OFFER,
    "channel_funnel": CHANNEL_FUNNEL,
}
