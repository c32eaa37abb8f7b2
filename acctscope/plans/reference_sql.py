"""Reference SQL (DuckDB dialect) stating what each report returns.

Each constant is a self-contained query over the stored tables registered as
views under their own names, with as-of date 2022-08-31. The test suite runs
these queries with DuckDB and compares them with the Spark reports, row by
row. They restate the rules independently of the Spark code: plain GROUP BY,
window functions and CASE expressions, with "first row in stored order" taken
from ``row_number() OVER ()`` of a plain scan.
"""

from __future__ import annotations

AS_OF = "DATE '2022-08-31'"


def _compact(expr: str) -> str:
    """yyyyMMdd prefix -> DATE, NULL when not a real date."""
    return f"CAST(try_strptime(substr({expr}, 1, 8), '%Y%m%d') AS DATE)"


def _month(expr: str) -> str:
    return f"CAST(try_strptime(substr({expr}, 1, 6), '%Y%m') AS DATE)"


def _dmy(expr: str, n: int | None = None) -> str:
    """day/month/year text (separator '/', '-' or space) -> DATE."""
    text = expr if n is None else f"substr({expr}, 1, {n})"
    t = f"translate({text}, '- ', '//')"
    return (
        f"CAST(coalesce(try_strptime({t}, '%d/%m/%Y'), try_strptime({t}, '%d/%b/%Y'), "
        f"try_strptime({t}, '%d/%B/%Y')) AS DATE)"
    )


def _table_text(c: str) -> str:
    return f"nullif(coalesce({c}, ''), 'NA')"


def _folder_text(c: str) -> str:
    return f"CASE WHEN {c} IN ('', 'NA') THEN NULL ELSE {c} END"


def _active(months: int, created: str = "created_date", login: str = "last_login_date",
            as_of: str = AS_OF) -> str:
    cut = f"CAST({as_of} - INTERVAL {months} MONTH AS DATE)"
    return (
        f"CASE WHEN {created} IS NULL THEN NULL WHEN {created} >= {cut} THEN 'yes' "
        f"WHEN {login} IS NULL THEN NULL WHEN {login} >= {cut} THEN 'yes' ELSE 'no' END"
    )


BASE_CTE = f"""
base AS (
  SELECT user_id, email,
         {_compact('created_date')} AS created_date,
         {_month('created_date')} AS created_month,
         TRY_CAST(substr(created_date, 1, 4) AS INTEGER) AS created_year,
         {_compact('last_login')} AS last_login_date,
         last_login
  FROM account_export
  WHERE created_date LIKE '20%' AND {_month('created_date')} <> DATE '2016-01-01'
),
activity AS (
  SELECT *, {_active(6)} AS active_6, {_active(12)} AS active_12 FROM base
)"""

ACCOUNT_BASE_SQL = f"""
WITH {BASE_CTE}
SELECT email, created_date, created_month, created_year, last_login_date FROM base
"""

ACCOUNT_EXPORT_REJECTS_SQL = f"""
SELECT user_id, email, created_date, last_login, display_name, reason FROM (
  SELECT *, CASE
      WHEN coalesce(created_date LIKE '20%', false) = false THEN 'bad_line'
      WHEN {_month('created_date')} = DATE '2016-01-01' THEN 'migration_month'
      WHEN {_month('created_date')} IS NULL THEN 'no_month'
    END AS reason
  FROM account_export
) WHERE reason IS NOT NULL
"""

ACCOUNT_ACTIVITY_DETAIL_SQL = f"""
WITH {BASE_CTE}
SELECT email, created_date, last_login_date, active_6, active_12 FROM activity
"""

ACCOUNTS_BY_YEAR_ACTIVE_6_12_SQL = f"""
WITH {BASE_CTE},
yearly AS (
  SELECT CAST(created_year AS VARCHAR) AS created_year, count(*) AS count,
         nullif(count(*) FILTER (WHERE active_6 = 'yes'), 0) AS active_6_months,
         nullif(count(*) FILTER (WHERE active_12 = 'yes'), 0) AS active_12_months
  FROM activity GROUP BY activity.created_year
),
withtotal AS (
  SELECT * FROM yearly
  UNION ALL
  SELECT 'Total', sum(count), sum(active_6_months), sum(active_12_months) FROM yearly
)
SELECT created_year, CAST(count AS BIGINT) AS count,
       CAST(active_6_months AS BIGINT) AS active_6_months,
       active_6_months / count AS percent_active_6,
       CAST(active_12_months AS BIGINT) AS active_12_months,
       active_12_months / count AS percent_active_12
FROM withtotal
"""

ACCOUNTS_BY_YEAR_ACTIVE_6M_SQL = f"""
SELECT created_year, count, active_6_months AS active, percent_active_6 AS percent_active
FROM ({ACCOUNTS_BY_YEAR_ACTIVE_6_12_SQL})
"""

ACCOUNTS_BY_YEAR_ACTIVE_12M_SQL = f"""
SELECT created_year, count, active_12_months AS active, percent_active_12 AS percent_active
FROM ({ACCOUNTS_BY_YEAR_ACTIVE_6_12_SQL})
"""

LOGIN_YEAR_BY_CREATED_YEAR_SQL = f"""
WITH {BASE_CTE},
pairs AS (
  SELECT CASE WHEN regexp_full_match(substr(last_login, 1, 4), '[0-9]{{4}}')
              THEN CAST(substr(last_login, 1, 4) AS INTEGER) END AS last_login_year,
         CAST(created_year AS BIGINT) AS created_year, count(*) AS Count
  FROM base GROUP BY 1, 2
)
SELECT CAST(last_login_year AS VARCHAR) AS last_login_year, created_year, CAST(Count AS BIGINT) AS Count
FROM pairs
UNION ALL
SELECT 'Total', CAST(sum(created_year) AS BIGINT), CAST(sum(Count) AS BIGINT) FROM pairs
"""

CREATED_YEAR_MONTH_SQL = f"""
WITH {BASE_CTE}
SELECT created_year, created_month, count(*) AS Count FROM base GROUP BY 1, 2
"""

MONTHLY_CREATIONS_SQL = f"""
WITH {BASE_CTE}
SELECT created_month, count(*) AS Count FROM base GROUP BY 1
"""

DUPLICATE_EMAIL_ACCOUNTS_SQL = """
SELECT email, count(DISTINCT user_id) AS accounts, count(*) AS lines
FROM account_export GROUP BY email HAVING count(DISTINCT user_id) >= 2
"""

EMAIL_CASE_COLLISIONS_SQL = """
WITH n AS (
  SELECT email, user_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS norm_email
  FROM account_export
)
SELECT norm_email, count(DISTINCT email) AS spellings, count(DISTINCT user_id) AS accounts
FROM n WHERE norm_email <> '' GROUP BY norm_email HAVING count(DISTINCT email) >= 2
"""

DORMANT_ACCOUNTS_SQL = f"""
WITH {BASE_CTE}
SELECT DISTINCT user_id, email, created_date, last_login_date,
       CAST(date_diff('day', last_login_date, {AS_OF}) AS INTEGER) AS days_since_login
FROM activity WHERE active_12 = 'no'
"""


def _first(table: str, select: str, key: str) -> str:
    """First row per key in stored order."""
    return f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT {select}, _rn FROM (SELECT *, row_number() OVER () AS _rn FROM {table})
) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY _rn) = 1
"""


RATES_FIRST_BY_EMAIL_SQL = _first(
    "rates_extract",
    f"{_table_text('email')} AS email, {_table_text('permission')} AS rates_permission, "
    f"{_dmy(_table_text('datetime'), 10)} AS rates_created_date",
    "email",
)
DOGS_FIRST_BY_EMAIL_SQL = _first(
    "dog_registrations",
    f"{_table_text('owner_email')} AS email, {_table_text('update_type')} AS dogs_update_type, "
    f"{_dmy(_table_text('created_date'), 10)} AS dogs_created_date",
    "email",
)
ACCOMMODATION_FIRST_BY_EMAIL_SQL = _first(
    "accommodation_bookings",
    f"{_table_text('customer_email')} AS email, {_table_text('booking_status')} AS accomm_booking_status, "
    f"{_dmy(_table_text('booking_creation_date'), 10)} AS accomm_created_date",
    "email",
)
AUX_ACCOUNTS_FIRST_BY_EMAIL_SQL = _first(
    "aux_accounts",
    f"{_table_text('profile_email')} AS email, CAST(customer_number AS BIGINT) AS aux_customer_number, "
    f"{_dmy(_table_text('last_authenticated_date'), 10)} AS aux_last_login_date, "
    f"{_dmy(_table_text('created_date'))} AS aux_created_date",
    "email",
)
ROOM_BOOKINGS_FIRST_BY_EMAIL_SQL = _first(
    "room_bookings",
    f"{_table_text('profile_email')} AS email, {_table_text('booking_status')} AS room_booking_status, "
    f"{_dmy(_table_text('booking_start_date'))} AS room_booking_date",
    "email",
)
VENUE_HIRE_READ_SQL = f"""
SELECT {_folder_text('source_file')} AS source_file, booking_id, {_folder_text('venue_name')} AS venue_name,
       {_folder_text('event_date')} AS event_date, {_folder_text('profile_email')} AS profile_email,
       {_folder_text('booking_status')} AS booking_status, attendee_count
FROM venue_hire
"""
VENUE_HIRE_FIRST_BY_EMAIL_SQL = _first(
    "venue_hire",
    f"{_folder_text('profile_email')} AS email, {_folder_text('booking_status')} AS venue_booking_status",
    "email",
)
SPORTS_FIRST_BY_EMAIL_SQL = f"""
SELECT 'casual' AS system, * FROM ({_first(
    "sports_casual",
    f"{_table_text('registration_email')} AS email, {_dmy(_table_text('date_created'))} AS sports_created_date",
    "email")})
UNION ALL
SELECT 'seasonal' AS system, * FROM ({_first(
    "sports_seasonal",
    f"{_table_text('primary_email_address')} AS email, {_dmy(_table_text('date_created'))} AS sports_created_date",
    "email")})
"""
_ORDER_CODE = f"regexp_replace({_folder_text('class_code')}, 'BC-Streamline', 'BC')"
FORM_ORDERS_BY_CLASS_SQL = f"""
SELECT class, email, order_code, lodged_date FROM (
  SELECT CASE order_code WHEN 'BC' THEN 'bc' WHEN 'RC' THEN 'rc' WHEN 'Licence' THEN 'licence'
                         WHEN 'BWOF Renewal' THEN 'bwof' END AS class, *
  FROM (SELECT {_ORDER_CODE} AS order_code, {_folder_text('email')} AS email,
               {_folder_text('lodged_date')} AS lodged_date, row_number() OVER () AS _rn
        FROM form_orders)
) WHERE class IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY class, email ORDER BY _rn) = 1
"""
SOLICITORS_FIRST_BY_EMAIL_SQL = _first(
    "solicitor_users",
    "nullif(p_uid, '') AS email, "
    "CAST(try_strptime(substr(nullif(created_ts, ''), 1, 10), '%Y-%m-%d') AS DATE) AS solicitors_created_date",
    "email",
)


def _usage_sql(sports_deduped: bool = False) -> str:
    sports = (
        f"""sports AS (
  SELECT email, sports_created_date FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY system, _rn) AS _k FROM (
      SELECT 0 AS system, {_table_text('registration_email')} AS email,
             {_dmy(_table_text('date_created'))} AS sports_created_date, row_number() OVER () AS _rn
      FROM sports_casual
      UNION ALL
      SELECT 1, {_table_text('primary_email_address')}, {_dmy(_table_text('date_created'))},
             row_number() OVER () FROM sports_seasonal)
  ) WHERE _k = 1
)"""
        if sports_deduped
        else f"sports AS ({SPORTS_FIRST_BY_EMAIL_SQL})"
    )
    orders = "\n".join(
        f"LEFT JOIN (SELECT * FROM orders WHERE class = '{c}') o_{c} ON b.email IS NOT DISTINCT FROM o_{c}.email"
        for c in ("bc", "rc", "licence", "bwof")
    )
    return f"""
WITH {BASE_CTE},
rates AS ({RATES_FIRST_BY_EMAIL_SQL}),
dogs AS ({DOGS_FIRST_BY_EMAIL_SQL}),
accomm AS ({ACCOMMODATION_FIRST_BY_EMAIL_SQL}),
aux AS ({AUX_ACCOUNTS_FIRST_BY_EMAIL_SQL}),
room AS ({ROOM_BOOKINGS_FIRST_BY_EMAIL_SQL}),
venue AS ({VENUE_HIRE_FIRST_BY_EMAIL_SQL}),
{sports},
orders AS ({FORM_ORDERS_BY_CLASS_SQL}),
sol AS ({SOLICITORS_FIRST_BY_EMAIL_SQL}),
joined AS (
  SELECT b.email, b.created_date, b.created_month, b.last_login_date, b.active_6 AS active_user,
         rates.rates_permission, rates.rates_created_date, dogs.dogs_update_type, dogs.dogs_created_date,
         accomm.accomm_booking_status, accomm.accomm_created_date, aux.aux_customer_number,
         aux.aux_last_login_date, aux.aux_created_date, room.room_booking_status, room.room_booking_date,
         venue.venue_booking_status, sports.sports_created_date,
         o_bc.order_code AS order_bc, o_bc.lodged_date AS order_bc_date,
         o_rc.order_code AS order_rc, o_rc.lodged_date AS order_rc_date,
         o_licence.order_code AS order_licence, o_licence.lodged_date AS order_licence_date,
         o_bwof.order_code AS order_bwof, o_bwof.lodged_date AS order_bwof_date,
         sol.solicitors_created_date
  FROM activity b
  LEFT JOIN rates ON b.email IS NOT DISTINCT FROM rates.email
  LEFT JOIN dogs ON b.email IS NOT DISTINCT FROM dogs.email
  LEFT JOIN accomm ON b.email IS NOT DISTINCT FROM accomm.email
  LEFT JOIN aux ON b.email IS NOT DISTINCT FROM aux.email
  LEFT JOIN room ON b.email IS NOT DISTINCT FROM room.email
  LEFT JOIN venue ON b.email IS NOT DISTINCT FROM venue.email
  LEFT JOIN sports ON b.email IS NOT DISTINCT FROM sports.email
  {orders}
  LEFT JOIN sol ON b.email IS NOT DISTINCT FROM sol.email
)
SELECT *, CAST(
    (rates_created_date IS NOT NULL)::INT + (dogs_created_date IS NOT NULL)::INT
  + (accomm_created_date IS NOT NULL)::INT + (room_booking_date IS NOT NULL)::INT
  + (venue_booking_status IS NOT NULL)::INT + (sports_created_date IS NOT NULL)::INT
  + (order_bc IS NOT NULL)::INT + (order_rc IS NOT NULL)::INT + (order_licence IS NOT NULL)::INT
  + (order_bwof IS NOT NULL)::INT + (solicitors_created_date IS NOT NULL)::INT AS INTEGER) AS total_services
FROM joined
"""


ACCOUNT_USAGE_SQL = _usage_sql()
ACCOUNT_USAGE_SPORTS_DEDUPED_SQL = f"""
SELECT email, created_date, active_user, sports_created_date, total_services FROM ({_usage_sql(True)})
"""

# Use test, headline test and "field" of each service, in report order.
_SERVICES = [
    ("rates", "rates_permission IS NOT NULL", "rates_permission IS NOT NULL", "rates_permission"),
    ("dogs", "dogs_update_type = 'New'", "dogs_update_type = 'New'", "dogs_update_type"),
    ("venue", "venue_booking_status IS NOT NULL", "venue_booking_status = 'Confirmed'", "venue_booking_status"),
    ("accommodation", "accomm_booking_status IS NOT NULL", "accomm_booking_status IS NOT NULL",
     "accomm_booking_status"),
    ("library_room", "room_booking_status IS NOT NULL", "room_booking_status IS NOT NULL", "room_booking_status"),
    ("sports", "sports_created_date IS NOT NULL", "sports_created_date IS NOT NULL", "sports_created_date"),
    ("bc", "order_bc IS NOT NULL", "order_bc IS NOT NULL", "order_bc"),
    ("rc", "order_rc IS NOT NULL", "order_rc IS NOT NULL", "order_rc"),
    ("licence", "order_licence IS NOT NULL", "order_licence IS NOT NULL", "order_licence"),
    ("bwof", "order_bwof IS NOT NULL", "order_bwof IS NOT NULL", "order_bwof"),
    ("solicitors", "solicitors_created_date IS NOT NULL", "solicitors_created_date IS NOT NULL",
     "solicitors_created_date"),
]

SERVICE_USAGE_SQL = f"""
WITH u AS ({ACCOUNT_USAGE_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{code}' AS service, count(*) FILTER (WHERE {head}) AS total, "
    f"count(*) FILTER (WHERE {head} AND active_user = 'yes') AS active, "
    f"CAST(count(*) FILTER (WHERE {head} AND active_user = 'yes') AS DOUBLE) "
    f"/ nullif(count(*) FILTER (WHERE {head}), 0) AS percent_active FROM u"
    for code, _, head, _ in _SERVICES
)

AUX_ACCOUNT_ACTIVITY_SQL = f"""
WITH u AS ({ACCOUNT_USAGE_SQL})
SELECT count(*) FILTER (WHERE aux_customer_number IS NOT NULL) AS total,
       count(*) FILTER (WHERE aux_customer_number IS NOT NULL AND active_user = 'yes') AS active
FROM u
"""

SERVICE_COUNT_DISTRIBUTION_SQL = f"""
WITH {BASE_CTE}, u AS ({ACCOUNT_USAGE_SQL})
SELECT total_services, count(*) AS count_accounts,
       count(*) / (SELECT count(*) FROM base) AS percent_accounts
FROM u GROUP BY total_services
"""


def _overlap_rows() -> str:
    parts = []
    for code, use, head, _ in _SERVICES:
        for other, ouse, _, _ in _SERVICES:
            if other != code:
                parts.append(
                    f"SELECT '{code}' AS base, '{other}' AS other, count(*) FILTER (WHERE ({use}) AND ({ouse})) "
                    f"AS total, count(*) FILTER (WHERE {head}) AS headline FROM u"
                )
        absent = " AND ".join(f"{f} IS NULL" for o, _, _, f in _SERVICES if o != code)
        parts.append(
            f"SELECT '{code}', 'none', count(*) FILTER (WHERE ({use}) AND {absent}), "
            f"count(*) FILTER (WHERE {head}) FROM u"
        )
    return "\nUNION ALL\n".join(parts)


SERVICE_OVERLAP_LONG_SQL = f"""
WITH u AS ({ACCOUNT_USAGE_SQL}),
rows AS ({_overlap_rows()})
SELECT base, other, CAST(total AS BIGINT) AS total, CAST(total AS DOUBLE) / nullif(headline, 0) AS percent_users
FROM rows
"""

OVERLAP_SQL = {
    code: f"SELECT other, total, percent_users FROM ({SERVICE_OVERLAP_LONG_SQL}) WHERE base = '{code}'"
    for code, _, _, _ in _SERVICES
}

SINGLE_SERVICE_USERS_SQL = f"""
WITH o AS ({SERVICE_OVERLAP_LONG_SQL}), s AS ({SERVICE_USAGE_SQL})
SELECT s.service, o.total AS no_others, s.total, CAST(o.total AS DOUBLE) / nullif(s.total, 0) AS percent_users
FROM s JOIN o ON o.base = s.service AND o.other = 'none'
"""

SERVICE_USAGE_BY_CREATED_YEAR_SQL = f"""
WITH u AS ({ACCOUNT_USAGE_SQL})
SELECT * FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT CAST(year(created_month) AS INTEGER) AS created_year, '{code}' AS service, "
    f"count(*) FILTER (WHERE {head}) AS total, count(*) FILTER (WHERE {head} AND active_user = 'yes') AS active "
    f"FROM u GROUP BY 1"
    for code, _, head, _ in _SERVICES
) + "\n) WHERE total > 0"

_NORM = "nullif(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '')"

SNAPSHOT_LONG_SQL = f"""
SELECT regexp_replace({_folder_text('source')}, '^.*?AllUsers-', '') AS label,
       {_folder_text('email')} AS email,
       {_compact(_folder_text('last_login'))} AS last_login_date
FROM account_snapshots
"""

SNAPSHOT_ROWS_CTE = f"""
snap AS (
  SELECT DISTINCT ON (snapshot_date, user_id) * FROM (
    SELECT CAST(regexp_extract(source, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS snapshot_date,
           user_id, email, created_date AS created_text, {_compact('last_login')} AS last_login_date
    FROM account_snapshots)
)"""

SNAPSHOT_INGEST_UPSERT_SQL = f"WITH {SNAPSHOT_ROWS_CTE} SELECT * FROM snap"

LOGIN_REGRESSIONS_SQL = f"""
WITH {SNAPSHOT_ROWS_CTE},
p AS (
  SELECT user_id, email,
         lag(snapshot_date) OVER w AS from_snapshot, snapshot_date AS to_snapshot,
         lag(last_login_date) OVER w AS from_login, last_login_date AS to_login
  FROM snap WINDOW w AS (PARTITION BY user_id ORDER BY snapshot_date)
)
SELECT *, CASE WHEN to_login IS NULL THEN 'vanished' ELSE 'backwards' END AS kind
FROM p WHERE from_snapshot IS NOT NULL AND from_login IS NOT NULL
  AND (to_login IS NULL OR to_login < from_login)
"""

ACTIVE_BY_SNAPSHOT_SQL = f"""
WITH {SNAPSHOT_ROWS_CTE},
a AS (SELECT snapshot_date, user_id,
             {_active(6, _compact('created_text'), 'last_login_date', 'snapshot_date')} AS act FROM snap)
SELECT snapshot_date, count(DISTINCT user_id) AS accounts,
       count(DISTINCT user_id) FILTER (WHERE act = 'yes') AS active,
       count(DISTINCT user_id) FILTER (WHERE act IS NULL) AS unknown
FROM a GROUP BY snapshot_date
"""

SNAPSHOT_ACCOUNT_CHURN_SQL = f"""
WITH {SNAPSHOT_ROWS_CTE},
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
      FROM (SELECT DISTINCT snapshot_date FROM snap))
SELECT d.snapshot_date, d.previous_date,
  (SELECT count(*) FROM snap s WHERE s.snapshot_date = d.snapshot_date
     AND NOT EXISTS (SELECT 1 FROM snap q WHERE q.snapshot_date = d.previous_date AND q.user_id = s.user_id)) AS added,
  (SELECT count(*) FROM snap q WHERE q.snapshot_date = d.previous_date
     AND NOT EXISTS (SELECT 1 FROM snap s WHERE s.snapshot_date = d.snapshot_date AND s.user_id = q.user_id)) AS removed
FROM d WHERE d.previous_date IS NOT NULL
"""

EXPORT_VS_LAST_SNAPSHOT_SQL = f"""
WITH {SNAPSHOT_ROWS_CTE},
latest AS (SELECT user_id, last_login_date AS snapshot_login FROM snap
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM snap)),
e AS (SELECT DISTINCT ON (user_id) user_id, email, {_compact('last_login')} AS export_login FROM account_export)
SELECT e.user_id, e.email, l.snapshot_login, e.export_login,
       CASE WHEN e.export_login IS NULL THEN 'vanished' ELSE 'backwards' END AS kind
FROM e JOIN latest l USING (user_id)
WHERE l.snapshot_login IS NOT NULL AND (e.export_login IS NULL OR e.export_login < l.snapshot_login)
"""


def _freshness(strict: bool) -> str:
    def mx(c: str) -> str:
        return f"CASE WHEN count(*) FILTER (WHERE {c} IS NULL) > 0 THEN NULL ELSE max({c}) END" if strict \
            else f"max({c})"

    def fmt(c: str) -> str:
        return f"strftime({mx(c)}, '%Y-%m-%d')"

    return f"""
WITH {BASE_CTE}
SELECT 'accounts' AS source, {fmt('created_date')} AS max_date FROM base
UNION ALL SELECT 'rates', {fmt('rates_created_date')} FROM ({RATES_FIRST_BY_EMAIL_SQL})
UNION ALL SELECT 'dogs', {fmt('dogs_created_date')} FROM ({DOGS_FIRST_BY_EMAIL_SQL})
UNION ALL SELECT 'accommodation', {fmt('accomm_created_date')} FROM ({ACCOMMODATION_FIRST_BY_EMAIL_SQL})
UNION ALL SELECT 'library_room', {fmt('room_booking_date')} FROM ({ROOM_BOOKINGS_FIRST_BY_EMAIL_SQL})
UNION ALL SELECT 'venue', 'Unknown'
UNION ALL SELECT 'sports', {fmt('sports_created_date')} FROM ({SPORTS_FIRST_BY_EMAIL_SQL})
UNION ALL SELECT 'orders', {mx('lodged_date')} FROM (SELECT {_folder_text('lodged_date')} AS lodged_date FROM form_orders)
UNION ALL SELECT 'solicitors', {fmt('solicitors_created_date')} FROM ({SOLICITORS_FIRST_BY_EMAIL_SQL})
"""


SOURCE_FRESHNESS_SQL = _freshness(True)
SOURCE_FRESHNESS_NA_RM_SQL = _freshness(False)

_DATE_RULES = [
    ("account_export", "created_date", _compact("created_date")),
    ("account_export", "last_login", _compact("last_login")),
    ("rates_extract", "datetime", _dmy("datetime", 10)),
    ("dog_registrations", "created_date", _dmy("created_date", 10)),
    ("accommodation_bookings", "booking_creation_date", _dmy("booking_creation_date", 10)),
    ("aux_accounts", "last_authenticated_date", _dmy("last_authenticated_date", 10)),
    ("aux_accounts", "created_date", _dmy("created_date")),
    ("room_bookings", "booking_start_date", _dmy("booking_start_date")),
    ("sports_casual", "date_created", _dmy("date_created")),
    ("sports_seasonal", "date_created", _dmy("date_created")),
    ("solicitor_users", "created_ts", "CAST(try_strptime(substr(created_ts, 1, 10), '%Y-%m-%d') AS DATE)"),
]

EXTRACT_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source, '{c}' AS \"column\", count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL OR {c} IN ('', 'NA')) AS missing, "
    f"count(*) FILTER (WHERE NOT ({c} IS NULL OR {c} IN ('', 'NA')) AND {rule} IS NULL) AS unparsable FROM {t}"
    for t, c, rule in _DATE_RULES
)

UNMATCHED_EXTRACT_EMAILS_SQL = f"""
WITH {BASE_CTE},
e AS (
  SELECT 'rates' AS source, {_table_text('email')} AS email FROM rates_extract
  UNION ALL SELECT 'dogs', {_table_text('owner_email')} FROM dog_registrations
  UNION ALL SELECT 'accommodation', {_table_text('customer_email')} FROM accommodation_bookings
  UNION ALL SELECT 'aux', {_table_text('profile_email')} FROM aux_accounts
  UNION ALL SELECT 'library_room', {_table_text('profile_email')} FROM room_bookings
  UNION ALL SELECT 'venue', {_folder_text('profile_email')} FROM venue_hire
  UNION ALL SELECT 'sports', {_table_text('registration_email')} FROM sports_casual
  UNION ALL SELECT 'sports', {_table_text('primary_email_address')} FROM sports_seasonal
  UNION ALL SELECT 'orders', email FROM ({FORM_ORDERS_BY_CLASS_SQL})
  UNION ALL SELECT 'solicitors', nullif(p_uid, '') FROM solicitor_users
),
d AS (SELECT DISTINCT source, email FROM e WHERE email IS NOT NULL AND email <> '')
SELECT source, count(*) AS emails,
       count(*) FILTER (WHERE email NOT IN (SELECT email FROM base)) AS unmatched
FROM d GROUP BY source
"""

def snapshot_wide_sql(dates: list[str]) -> str:
    """Wide snapshot table for the given export dates (yyyy-mm-dd)."""
    cols = ", ".join(
        f"max(last_login_date) FILTER (WHERE snapshot_date = DATE '{d}') AS \"{d}\"" for d in dates
    )
    return f"""
WITH {SNAPSHOT_ROWS_CTE}
SELECT user_id, arg_max(email, snapshot_date) AS email, {cols} FROM snap GROUP BY user_id
"""


# Query name -> reference SQL.
def _uses(table: str, service: str, email: str, date: str) -> str:
    return f"SELECT {service} AS service, {email} AS email, {date} AS use_date FROM {table}"


_ISO_OR_DMY_LODGED = (
    f"coalesce(CAST(try_strptime(substr({_folder_text('lodged_date')}, 1, 10), '%Y-%m-%d') AS DATE), "
    f"{_dmy(_folder_text('lodged_date'), 10)})"
)
SERVICE_FIRST_USE_BY_MONTH_SQL = f"""
WITH uses AS (
  {_uses("rates_extract", "'rates'", _table_text('email'), _dmy(_table_text('datetime'), 10))}
  UNION ALL {_uses("dog_registrations", "'dogs'", _table_text('owner_email'), _dmy(_table_text('created_date'), 10))}
  UNION ALL {_uses("accommodation_bookings", "'accommodation'", _table_text('customer_email'),
                   _dmy(_table_text('booking_creation_date'), 10))}
  UNION ALL {_uses("room_bookings", "'library_room'", _table_text('profile_email'),
                   _dmy(_table_text('booking_start_date')))}
  UNION ALL {_uses("solicitor_users", "'solicitors'", "nullif(p_uid, '')",
                   "CAST(try_strptime(substr(nullif(created_ts, ''), 1, 10), '%Y-%m-%d') AS DATE)")}
  UNION ALL {_uses("venue_hire", "'venue'", _folder_text('profile_email'), _dmy(_folder_text('event_date')))}
  UNION ALL {_uses("sports_casual", "'sports'", _table_text('registration_email'), _dmy(_table_text('date_created')))}
  UNION ALL {_uses("sports_seasonal", "'sports'", _table_text('primary_email_address'),
                   _dmy(_table_text('date_created')))}
  UNION ALL SELECT * FROM (
    {_uses("form_orders", f"CASE {_ORDER_CODE} WHEN 'BC' THEN 'bc' WHEN 'RC' THEN 'rc' WHEN 'Licence' THEN 'licence' "
                          f"WHEN 'BWOF Renewal' THEN 'bwof' END", _folder_text('email'), _ISO_OR_DMY_LODGED)}
  ) WHERE service IS NOT NULL
), firsts AS (
  SELECT service, email, min(use_date) AS first_use FROM uses
  WHERE email IS NOT NULL AND use_date IS NOT NULL GROUP BY service, email
)
SELECT service, CAST(date_trunc('month', first_use) AS DATE) AS month, count(*) AS new_users
FROM firsts GROUP BY 1, 2
"""

def _duplicates(table: str, id_column: str | None) -> str:
    if id_column is None:
        ids = "CAST(NULL AS VARCHAR) AS id_column, CAST(NULL AS BIGINT) AS repeated_ids, CAST(NULL AS BIGINT) AS extra_id_rows"
    else:
        repeated = f"SELECT count(*) AS k FROM {table} WHERE {id_column} IS NOT NULL GROUP BY {id_column} HAVING count(*) > 1"
        ids = (f"'{id_column}' AS id_column, (SELECT count(*) FROM ({repeated})) AS repeated_ids, "
               f"(SELECT coalesce(sum(k - 1), 0) FROM ({repeated})) AS extra_id_rows")
    return f"""SELECT '{table}' AS source, (SELECT count(*) FROM {table}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
       {ids}"""


EXTRACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join([
    _duplicates("rates_extract", None),
    _duplicates("dog_registrations", None),
    _duplicates("accommodation_bookings", "booking_ref"),
    _duplicates("aux_accounts", None),
    _duplicates("room_bookings", None),
    _duplicates("venue_hire", "booking_id"),
    _duplicates("sports_casual", None),
    _duplicates("sports_seasonal", None),
    _duplicates("form_orders", "order_id"),
    _duplicates("solicitor_users", None),
])

SIGN_INS_CTE = f"""
logged AS (
  SELECT DISTINCT signin_id, user_id, {_compact('signed_in_at')} AS signed_in FROM sign_in_log
  WHERE user_id IS NOT NULL AND {_compact('signed_in_at')} IS NOT NULL
)"""

MONTHLY_ACTIVE_SERIES_SQL = f"""
WITH {BASE_CTE}, {SIGN_INS_CTE},
accounts AS (SELECT DISTINCT user_id, created_date FROM base WHERE created_date IS NOT NULL),
months AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', min(created_date)), {AS_OF}, INTERVAL 1 MONTH)) AS m FROM accounts)
  WHERE last_day(CAST(m AS DATE)) <= {AS_OF}
),
used AS (
  SELECT DISTINCT user_id, created_date AS day FROM accounts UNION SELECT user_id, signed_in FROM logged
),
active AS (
  SELECT month_end, count(DISTINCT user_id) AS active
  FROM months JOIN used ON day <= month_end AND day >= CAST(month_end - INTERVAL 6 MONTH AS DATE)
  JOIN accounts USING (user_id) WHERE created_date <= month_end GROUP BY month_end
),
totals AS (
  SELECT month_end, count(*) AS accounts FROM months JOIN accounts ON created_date <= month_end GROUP BY month_end
)
SELECT month_end, accounts, coalesce(active, 0) AS active, coalesce(active, 0) / accounts AS percent_active
FROM totals LEFT JOIN active USING (month_end)
"""

SIGN_IN_RETENTION_SQL = f"""
WITH {BASE_CTE}, {SIGN_INS_CTE},
accounts AS (SELECT DISTINCT user_id, created_month FROM base),
cells AS (
  SELECT created_month, CAST(m AS INTEGER) AS months_after, accounts
  FROM (SELECT created_month, count(*) AS accounts FROM accounts GROUP BY ALL),
       generate_series(0, 1200) AS g(m)
  WHERE created_month + to_months(CAST(m AS INTEGER)) <= {AS_OF}
)
SELECT created_month, months_after, accounts, returned, returned / accounts AS percent_returned
FROM (
  SELECT c.*, (
    SELECT count(DISTINCT user_id) FROM accounts a JOIN logged l USING (user_id)
    WHERE a.created_month = c.created_month AND signed_in <= {AS_OF}
      AND date_trunc('month', signed_in) = c.created_month + to_months(c.months_after)
  ) AS returned FROM cells c
)
"""

LAST_LOGIN_AUDIT_SQL = f"""
WITH {SIGN_INS_CTE},
dates AS (
  SELECT DISTINCT user_id, email, {_compact('last_login')} AS export_login,
         (SELECT max(signed_in) FROM logged l WHERE l.user_id = e.user_id) AS log_login
  FROM account_export e
)
SELECT *, CASE WHEN export_login IS NULL THEN 'missing' WHEN log_login IS NULL THEN 'unlogged'
               WHEN export_login < log_login THEN 'early' ELSE 'late' END AS kind
FROM dates WHERE export_login IS DISTINCT FROM log_login
"""

ACCOUNT_LAST_LOGIN_SQL = f"""
WITH {SIGN_INS_CTE}
SELECT user_id, max(signed_in) AS last_login, count(DISTINCT signin_id) AS sign_ins FROM logged GROUP BY user_id
"""

SERVICE_USES_CTE = f"""
read AS (
  SELECT 'rates' AS service, email, {_dmy('datetime', 10)} AS used_on
  FROM (SELECT DISTINCT * FROM rates_extract) WHERE {_table_text('permission')} IS NOT NULL
  UNION ALL SELECT 'dogs', owner_email, {_dmy('created_date', 10)}
  FROM (SELECT DISTINCT * FROM dog_registrations) WHERE update_type = 'New'
  UNION ALL SELECT 'venue', profile_email, {_dmy('event_date')}
  FROM (SELECT DISTINCT * FROM venue_hire) WHERE booking_status = 'Confirmed'
  UNION ALL SELECT 'accommodation', customer_email, {_dmy('booking_creation_date', 10)}
  FROM (SELECT DISTINCT * FROM accommodation_bookings) WHERE {_table_text('booking_status')} IS NOT NULL
  UNION ALL SELECT 'library_room', profile_email, {_dmy('booking_start_date')}
  FROM (SELECT DISTINCT * FROM room_bookings) WHERE {_table_text('booking_status')} IS NOT NULL
  UNION ALL SELECT 'sports', registration_email, {_dmy('date_created')} FROM (SELECT DISTINCT * FROM sports_casual)
  UNION ALL SELECT 'sports', primary_email_address, {_dmy('date_created')} FROM (SELECT DISTINCT * FROM sports_seasonal)
  UNION ALL SELECT 'solicitors', p_uid, CAST(try_strptime(substr(created_ts, 1, 10), '%Y-%m-%d') AS DATE)
  FROM (SELECT DISTINCT * FROM solicitor_users)
  UNION ALL
  SELECT CASE regexp_replace(class_code, 'BC-Streamline', 'BC')
           WHEN 'BC' THEN 'bc' WHEN 'RC' THEN 'rc' WHEN 'Licence' THEN 'licence' WHEN 'BWOF Renewal' THEN 'bwof' END,
         email, CAST(coalesce(try_strptime(lodged_date, '%Y-%m-%d'), try_strptime(lodged_date, '%d/%m/%Y')) AS DATE)
  FROM (SELECT DISTINCT * FROM form_orders)
),
uses AS (
  SELECT *, list_position(['rates', 'dogs', 'venue', 'accommodation', 'library_room', 'sports', 'bc', 'rc', 'licence', 'bwof',
                           'solicitors'], service) AS place
  FROM read WHERE service IS NOT NULL AND used_on IS NOT NULL AND email NOT IN ('', 'NA')
)"""

SERVICE_USES_SQL = f"WITH {SERVICE_USES_CTE} SELECT service, email, used_on FROM uses"

SERVICE_NEXT_STEPS_SQL = f"""
WITH {SERVICE_USES_CTE},
first AS (SELECT email, service, place, min(used_on) AS since FROM uses GROUP BY ALL),
steps AS (
  SELECT a.service, a.since, arg_min(b.service, (b.since, b.place)) AS following, min(b.since) AS next_since
  FROM first a LEFT JOIN first b ON a.email = b.email AND (b.since, b.place) > (a.since, a.place)
  GROUP BY a.email, a.service, a.since
)
SELECT service, coalesce(following, 'none') AS next_service, count(*) AS emails,
       count(*) / (SELECT count(*) FROM first f WHERE f.service = steps.service) AS percent_emails,
       CAST(median(next_since - since) AS DOUBLE) AS median_days
FROM steps GROUP BY service, following
"""

SERVICE_USE_CONCENTRATION_SQL = f"""
WITH {SERVICE_USES_CTE},
users AS (SELECT service, email, count(*) AS times FROM uses GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY service ORDER BY times DESC) AS place,
         count(*) OVER (PARTITION BY service) AS number, sum(times) OVER (PARTITION BY service) AS total
  FROM users
)
SELECT service, CAST(top AS INTEGER) AS top_percent, count(*) AS users, CAST(sum(times) AS BIGINT) AS uses,
       sum(times) / any_value(total) AS percent_uses
FROM ranked, (VALUES (1), (10), (50)) AS shares(top)
WHERE (place - 1) * 100 < number * top
GROUP BY service, top
"""

ACCOUNTS_CREATED_FOR_SERVICE_SQL = f"""
WITH {BASE_CTE}, {SERVICE_USES_CTE},
accounts AS (SELECT DISTINCT user_id, email, created_date, created_month, last_login_date FROM base WHERE created_date IS NOT NULL),
days AS (SELECT email, used_on, arg_min(service, place) AS service FROM uses GROUP BY ALL),
firsts AS (
  SELECT a.*, d.used_on, d.service FROM accounts a ASOF LEFT JOIN days d ON a.email = d.email AND a.created_date <= d.used_on
)
SELECT created_month, coalesce(service, 'none') AS created_for, count(*) AS accounts,
       count(*) FILTER (last_login_date IS NULL OR last_login_date <= coalesce(used_on, created_date)) AS unused_since
FROM firsts GROUP BY ALL
"""

RETURN_BY_MONTHS_AWAY_SQL = f"""
WITH {BASE_CTE}, {SIGN_INS_CTE},
days AS (
  SELECT DISTINCT user_id, signed_in FROM logged WHERE signed_in <= {AS_OF} AND user_id IN (SELECT user_id FROM base)
),
absences AS (SELECT signed_in, lead(signed_in) OVER (PARTITION BY user_id ORDER BY signed_in) AS back FROM days),
rates AS (
  SELECT CAST(n AS INTEGER) AS months_away, count(*) AS away,
         count(*) FILTER (back <= signed_in + to_months(CAST(n + 1 AS INTEGER))) AS returned
  FROM absences, range(0, 200) AS months(n)
  WHERE signed_in + to_months(CAST(n + 1 AS INTEGER)) <= {AS_OF}
    AND (back IS NULL OR back > signed_in + to_months(CAST(n AS INTEGER)))
  GROUP BY n
)
SELECT *, returned / away AS percent_returned, product(1 - returned / away) OVER (ORDER BY months_away) AS percent_still_away
FROM rates
"""

DORMANT_RETURN_ALERTS_SQL = f"""
WITH {SIGN_INS_CTE},
days AS (SELECT DISTINCT user_id, signed_in FROM logged),
pairs AS (
  SELECT user_id, lag(signed_in) OVER (PARTITION BY user_id ORDER BY signed_in) AS previous_on, signed_in AS returned_on FROM days
)
SELECT *, CAST(returned_on - previous_on AS INTEGER) AS days_away FROM pairs
WHERE returned_on > previous_on + INTERVAL 12 MONTH
"""

ACCOUNT_HISTORY_SQL = f"""
WITH stacked AS (
  SELECT CAST(regexp_extract(source, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE) AS export_date,
         user_id, email, created_date, last_login FROM account_snapshots
  UNION ALL SELECT {AS_OF}, user_id, email, created_date, last_login FROM account_export
),
dates AS (
  SELECT export_date, row_number() OVER (ORDER BY export_date) AS place, lead(export_date) OVER (ORDER BY export_date) AS following
  FROM (SELECT DISTINCT export_date FROM stacked)
),
held AS (
  SELECT DISTINCT place, export_date, following, user_id, nullif(email, '') AS email, nullif(created_date, '') AS created_text,
         nullif(last_login, '') AS last_login_text
  FROM stacked JOIN dates USING (export_date)
),
series AS (
  SELECT *, place - row_number() OVER (PARTITION BY user_id, email, created_text, last_login_text ORDER BY place) AS run FROM held
)
SELECT user_id, email, created_text, last_login_text, min(export_date) AS valid_from, arg_max(coalesce(following, 'infinity'::DATE), place) AS until,
       CASE WHEN isfinite(until) THEN until END AS valid_to
FROM series GROUP BY user_id, email, created_text, last_login_text, run
"""

SERVICE_EMAIL_TABLES = {
    "aux_accounts": "profile_email", "rates_extract": "email", "dog_registrations": "owner_email",
    "accommodation_bookings": "customer_email", "room_bookings": "profile_email", "venue_hire": "profile_email",
    "sports_casual": "registration_email", "sports_seasonal": "primary_email_address", "form_orders": "email",
    "solicitor_users": "p_uid",
}


def _known_email(expr: str) -> str:
    return f"nullif(nullif(lower(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')), ''), 'na')"


FORMER_EMAIL_MATCHES_SQL = f"""
WITH services AS (
  SELECT {_known_email('email')} AS norm, count(*) AS service_rows
  FROM ({' UNION ALL '.join(f'SELECT {column} AS email FROM {table}' for table, column in SERVICE_EMAIL_TABLES.items())})
  GROUP BY norm
),
former AS (
  SELECT {_known_email('email')} AS norm, user_id,
         max(CAST(regexp_extract(source, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE)) AS last_seen
  FROM account_snapshots GROUP BY ALL
)
SELECT norm AS email, user_id, (SELECT any_value(e.email) FROM account_export e WHERE e.user_id = former.user_id) AS current_email,
       last_seen, service_rows
FROM former JOIN services USING (norm)
WHERE norm NOT IN (SELECT {_known_email('email')} FROM account_export WHERE {_known_email('email')} IS NOT NULL)
"""

_PURGED = "user_id IN (SELECT user_id FROM leaving)"
DORMANT_ACCOUNT_PURGE_SQL = f"""
WITH leaving AS (SELECT user_id FROM ({DORMANT_ACCOUNTS_SQL})),
holders AS (
  SELECT {_known_email('email')} AS norm, {_PURGED} AS leaves FROM account_export
  UNION ALL SELECT {_known_email('email')}, {_PURGED} FROM account_snapshots
),
gone AS (SELECT norm FROM holders WHERE norm IS NOT NULL GROUP BY norm HAVING bool_and(leaves)),
judged AS (
  {' UNION ALL '.join(f"SELECT '{table}' AS table_name, coalesce({_PURGED}, false) AS removed FROM {table}"
                      for table in ('account_export', 'account_snapshots', 'sign_in_log'))}
  UNION ALL
  {' UNION ALL '.join(f"SELECT '{table}', coalesce({_known_email(column)} IN (SELECT norm FROM gone), false) FROM {table}"
                      for table, column in SERVICE_EMAIL_TABLES.items())}
)
SELECT table_name, count(*) FILTER (NOT removed) AS kept, count(*) FILTER (removed) AS removed FROM judged GROUP BY table_name
"""

REFERENCE_SQL = {
    "account_base": ACCOUNT_BASE_SQL,
    "account_export_rejects": ACCOUNT_EXPORT_REJECTS_SQL,
    "account_activity_detail": ACCOUNT_ACTIVITY_DETAIL_SQL,
    "accounts_by_year_active_6_12": ACCOUNTS_BY_YEAR_ACTIVE_6_12_SQL,
    "accounts_by_year_active_6m": ACCOUNTS_BY_YEAR_ACTIVE_6M_SQL,
    "accounts_by_year_active_12m": ACCOUNTS_BY_YEAR_ACTIVE_12M_SQL,
    "account_profile_run": ACCOUNTS_BY_YEAR_ACTIVE_6_12_SQL,
    "login_year_by_created_year": LOGIN_YEAR_BY_CREATED_YEAR_SQL,
    "created_year_month": CREATED_YEAR_MONTH_SQL,
    "monthly_creations": MONTHLY_CREATIONS_SQL,
    "duplicate_email_accounts": DUPLICATE_EMAIL_ACCOUNTS_SQL,
    "email_case_collisions": EMAIL_CASE_COLLISIONS_SQL,
    "dormant_accounts": DORMANT_ACCOUNTS_SQL,
    "rates_first_by_email": RATES_FIRST_BY_EMAIL_SQL,
    "dogs_first_by_email": DOGS_FIRST_BY_EMAIL_SQL,
    "accommodation_first_by_email": ACCOMMODATION_FIRST_BY_EMAIL_SQL,
    "aux_accounts_first_by_email": AUX_ACCOUNTS_FIRST_BY_EMAIL_SQL,
    "room_bookings_first_by_email": ROOM_BOOKINGS_FIRST_BY_EMAIL_SQL,
    "venue_hire_read": VENUE_HIRE_READ_SQL,
    "venue_hire_first_by_email": VENUE_HIRE_FIRST_BY_EMAIL_SQL,
    "sports_first_by_email": SPORTS_FIRST_BY_EMAIL_SQL,
    "form_orders_by_class": FORM_ORDERS_BY_CLASS_SQL,
    "solicitors_first_by_email": SOLICITORS_FIRST_BY_EMAIL_SQL,
    "account_usage": ACCOUNT_USAGE_SQL,
    "cross_reference_run": ACCOUNT_USAGE_SQL,
    "account_usage_sports_deduped": ACCOUNT_USAGE_SPORTS_DEDUPED_SQL,
    "service_usage": SERVICE_USAGE_SQL,
    "dashboard_refresh_run": SERVICE_USAGE_SQL,
    "aux_account_activity": AUX_ACCOUNT_ACTIVITY_SQL,
    "service_count_distribution": SERVICE_COUNT_DISTRIBUTION_SQL,
    "service_overlap_long": SERVICE_OVERLAP_LONG_SQL,
    **{f"{code}_overlap": sql for code, sql in OVERLAP_SQL.items()},
    "single_service_users": SINGLE_SERVICE_USERS_SQL,
    "service_usage_by_created_year": SERVICE_USAGE_BY_CREATED_YEAR_SQL,
    "snapshot_long": SNAPSHOT_LONG_SQL,
    "snapshot_ingest_upsert": SNAPSHOT_INGEST_UPSERT_SQL,
    "login_regressions": LOGIN_REGRESSIONS_SQL,
    "active_by_snapshot": ACTIVE_BY_SNAPSHOT_SQL,
    "snapshot_account_churn": SNAPSHOT_ACCOUNT_CHURN_SQL,
    "export_vs_last_snapshot": EXPORT_VS_LAST_SNAPSHOT_SQL,
    "source_freshness": SOURCE_FRESHNESS_SQL,
    "source_freshness_na_rm": SOURCE_FRESHNESS_NA_RM_SQL,
    "extract_parse_failures": EXTRACT_PARSE_FAILURES_SQL,
    "unmatched_extract_emails": UNMATCHED_EXTRACT_EMAILS_SQL,
    "service_first_use_by_month": SERVICE_FIRST_USE_BY_MONTH_SQL,
    "extract_duplicate_rows": EXTRACT_DUPLICATE_ROWS_SQL,
    "monthly_active_series": MONTHLY_ACTIVE_SERIES_SQL,
    "sign_in_retention": SIGN_IN_RETENTION_SQL,
    "last_login_audit": LAST_LOGIN_AUDIT_SQL,
    "account_last_login_stream": ACCOUNT_LAST_LOGIN_SQL,
    "service_uses": SERVICE_USES_SQL,
    "service_next_steps": SERVICE_NEXT_STEPS_SQL,
    "service_use_concentration": SERVICE_USE_CONCENTRATION_SQL,
    "accounts_created_for_service": ACCOUNTS_CREATED_FOR_SERVICE_SQL,
    "return_by_months_away": RETURN_BY_MONTHS_AWAY_SQL,
    "dormant_return_alerts_stream": DORMANT_RETURN_ALERTS_SQL,
    "account_history_run": ACCOUNT_HISTORY_SQL,
    "former_email_matches": FORMER_EMAIL_MATCHES_SQL,
    "dormant_account_purge_run": DORMANT_ACCOUNT_PURGE_SQL,
}
