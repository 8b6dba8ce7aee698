"""Building blocks of the DuckDB statements that say in plain SQL what the queries return.

The statements are written for clarity and not for scale. The tests compare each query with its own.
"""

from shoptrail.sources.schema import ACTION_COLUMNS, NUMBER_COLUMNS

ACTION_COLUMNS_SQL = ", ".join(ACTION_COLUMNS)

IS_CLICK = "click_category_id <> -1"
IS_PRODUCT_CLICK = "click_category_id <> -1 AND click_product_id <> -1"
IS_SEARCH = "click_category_id = -1 AND search_keyword <> 'null'"
ACTION_TYPE = """
    CASE WHEN click_category_id <> -1 THEN 'click'
         WHEN order_category_ids <> 'null' THEN 'order'
         WHEN pay_category_ids <> 'null' THEN 'pay' END"""
ACTION_TYPE_COUNTS = """
    count(*) FILTER (action = 'click') AS click_count,
    count(*) FILTER (action = 'order') AS order_count,
    count(*) FILTER (action = 'pay') AS pay_count"""
POPULARITY_ORDER = "click_count DESC, order_count DESC, pay_count DESC"
ON_PATH = "page_id BETWEEN 1 AND 6"
RATE_TEXT = "regexp_replace(printf('%.2f%%', 100 * rate), '^0', '')"


def timed_actions(actions: str) -> str:
    """The actions with a valid time, added as the timestamp ``ts`` and in seconds as ``sec``."""
    return f"""(
        SELECT *, CAST(epoch(ts) AS BIGINT) AS sec
        FROM (SELECT *, TRY_CAST(action_time AS TIMESTAMP) AS ts FROM {actions})
        WHERE length(action_time) = 19 AND CAST(ts AS VARCHAR) = action_time)"""


TIMED_ACTIONS = timed_actions("visit_actions")

# The actions of the sessions that never act faster than a person can.
NON_ROBOT_ACTIONS = f"""(
    SELECT * FROM visit_actions WHERE session_id NOT IN (
        SELECT session_id FROM {TIMED_ACTIONS}
        GROUP BY session_id, date_trunc('minute', ts) HAVING count(*) > 30))"""

# The late actions that the stored log lacks, each with the first delivery that brought it.
NEW_ACTIONS = f"""(
    SELECT {ACTION_COLUMNS_SQL}, min(delivery_no) AS delivery_no
    FROM late_actions ANTI JOIN visit_actions USING ({ACTION_COLUMNS_SQL})
    GROUP BY ALL)"""


def _parse_field(name: str) -> str:
    text = f"fields[{ACTION_COLUMNS.index(name) + 1}]"
    if name not in NUMBER_COLUMNS:
        return text
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


# Every raw line with its fields, where a number that is missing or malformed is null.
SPLIT_LINES = f"""(
    SELECT *, {", ".join(f"{_parse_field(name)} AS {name}" for name in ACTION_COLUMNS)}
    FROM (SELECT *, string_split(line, '_') AS fields FROM log_lines))"""
IS_WELL_FORMED = " AND ".join(f"{name} IS NOT NULL" for name in NUMBER_COLUMNS)
PARSED_ACTIONS = f"(SELECT log_file, line_no, {ACTION_COLUMNS_SQL} FROM {SPLIT_LINES} WHERE {IS_WELL_FORMED})"


def list_entries(text: str) -> str:
    """The entries of a comma list."""
    return f"""
        CASE WHEN regexp_full_match({text}, ',+') THEN []
             ELSE string_split(regexp_replace({text}, ',+$', ''), ',') END"""


def category_events(actions: str) -> str:
    """The actions, once per category that they count for."""
    return f"""(
        SELECT *, unnest(ids) AS category_id, generate_subscripts(ids, 1) AS entry_no
        FROM (SELECT *, {ACTION_TYPE} AS action,
                     CASE action WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
                                 WHEN 'order' THEN {list_entries("order_category_ids")}
                                 WHEN 'pay' THEN {list_entries("pay_category_ids")} END AS ids
              FROM {actions}))"""


def ranked_categories(actions: str, by: str = "0") -> str:
    """All categories with their counts and rank within each value of ``by``, named ``part``."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY part ORDER BY {POPULARITY_ORDER}, category_id) AS rk
        FROM (SELECT ({by}) AS part, category_id, {ACTION_TYPE_COUNTS}
              FROM {category_events(actions)} GROUP BY part, category_id))"""


def top_category_ids(actions: str, condition: str = "true") -> str:
    """The ids, as integers, of those of the ten hottest categories that meet ``condition``."""
    return f"""(
        SELECT TRY_CAST(category_id AS BIGINT) FROM {ranked_categories(actions)}
        WHERE rk <= 10 AND {condition})"""


def top_sessions(actions: str, condition: str) -> str:
    """Per clicked category, the ten sessions with most rows that meet ``condition``."""
    return f"""(
        SELECT category_id,
               row_number() OVER (PARTITION BY category_id ORDER BY cnt DESC, session_id) AS rk,
               session_id, cnt
        FROM (SELECT click_category_id AS category_id, session_id, count(*) AS cnt
              FROM {actions} WHERE {condition} GROUP BY ALL)
        QUALIFY rk <= 10)"""


def moves(actions: str, tie: str = "date") -> str:
    """The actions with their position in the session and the next action's page."""
    return f"""(
        SELECT *, row_number() OVER visit AS step_no, lead(page_id) OVER visit AS next_page_id
        FROM {actions}
        WINDOW visit AS (PARTITION BY session_id ORDER BY action_time, page_id, {tie}))"""


PAGE_TRANSITIONS = moves("visit_actions")


def flow_counts(moved: str, by: str = "") -> str:
    """The counts and rate of each flow of the checkout path whose first page occurs."""
    return f"""(
        SELECT *, flow_count / page_count AS rate
        FROM (SELECT {by and f"{by},"} concat(page_id, '->', page_id + 1) AS flow,
                     count(*) FILTER (next_page_id = page_id + 1) AS flow_count,
                     count(*) AS page_count
              FROM {moved} WHERE {ON_PATH} GROUP BY ALL))"""


def conversion(actions: str) -> str:
    """The flows of the checkout path that occur, with their rate as text."""
    return f"""(
        SELECT *, {RATE_TEXT} AS rate_text
        FROM {flow_counts(moves(actions))} WHERE flow_count > 0)"""


def distinct_words(text: str) -> str:
    """The distinct lower-cased words of a text, in order."""
    return (
        rf"list_sort(list_distinct(regexp_extract_all(lower({text}), '[\pL\pM\pN]+')))"
    )


def quintile_score(value: str) -> str:
    """1, plus 1 for every fifth of all rows that has a smaller value."""
    return f"CAST(1 + 5 * (rank() OVER (ORDER BY {value}) - 1) // count(*) OVER () AS INTEGER)"
