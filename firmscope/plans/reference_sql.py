"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each statement reads the source tables registered as views under their own names. Shared pieces (time parsing,
key rules, newest-row windows, rule tables) are built once as SQL text below. The rule tables come from
``firmscope.presets`` so the statements state the same vocabulary the coders use; the coder logic itself is
written independently here, in plain SQL.
"""

from __future__ import annotations

from firmscope import presets
from firmscope.specs import (
    ATTRIBUTES,
    CATALOG,
    COMPANY_TABLES,
    CONTACT,
    CUSTOMS_CREDIT,
    CUSTOMS_RATING,
    EVENTS,
    EXECUTE_PERSONS,
    OUTBOUND_INVESTMENTS,
    REGISTRY,
    SATELLITES,
    BUSINESS_CHANGES,
    SourceSpec,
)

WS = "[\\s　]"
SHAPE = (
    "^(\\d{4}-\\d{1,2}-\\d{1,2}( \\d{1,2}:\\d{1,2}(:\\d{1,2})?)?"
    "|\\d{4}-\\d{1,2}-\\d{1,2}T\\d{1,2}:\\d{1,2}:\\d{1,2}(\\.\\d{1,6})?"
    "|\\d{4}/\\d{1,2}/\\d{1,2}( \\d{1,2}:\\d{1,2}(:\\d{1,2})?)?"
    "|\\d{8})$"
)
PARTS = "^(\\d{4})-(\\d{1,2})-(\\d{1,2})(?: (\\d{1,2}):(\\d{1,2})(?::(\\d{1,2})(?:\\.(\\d{1,6}))?)?)?$"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _list(values) -> str:
    return ", ".join(_q(v) for v in values)


def ts(x: str) -> str:
    """Timestamp parse of text ``x``: trimmed, shape-checked, canonicalised and cast; otherwise NULL."""
    s = f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"
    iso = f"translate(regexp_replace({s}, '^(\\d{{4}})(\\d{{2}})(\\d{{2}})$', '\\1-\\2-\\3'), '/T', '- ')"

    def g(i: int) -> str:
        return f"regexp_extract({iso}, '{PARTS}', {i})"

    def pad(i: int) -> str:
        return f"lpad(CASE WHEN {g(i)} = '' THEN '0' ELSE {g(i)} END, 2, '0')"

    canonical = (
        f"{g(1)} || '-' || lpad({g(2)}, 2, '0') || '-' || lpad({g(3)}, 2, '0') || ' ' || {pad(4)} || ':' || "
        f"{pad(5)} || ':' || {pad(6)} || '.' || rpad({g(7)}, 6, '0')"
    )
    return (
        f"(CASE WHEN regexp_matches({s}, '{SHAPE}') AND ({g(4)} = '' OR CAST({g(4)} AS INTEGER) < 24) "
        f"THEN try_cast({canonical} AS TIMESTAMP) END)"
    )


def repair(x: str) -> str:
    """Founding-date repair of text ``x``: a parseable timestamp, else the first embedded y年M月d / y-M-d."""
    pat = "(\\d{4})[年-](\\d{1,2})[月-](\\d{1,2})"
    emb = (
        f"(CASE WHEN regexp_extract({x}, '{pat}', 1) <> '' THEN try_cast(regexp_extract({x}, '{pat}', 1) || '-' || "
        f"lpad(regexp_extract({x}, '{pat}', 2), 2, '0') || '-' || lpad(regexp_extract({x}, '{pat}', 3), 2, '0') "
        f"AS TIMESTAMP) END)"
    )
    return f"coalesce({ts(x)}, {emb})"


def age(reg: str, at: str) -> str:
    return f"CAST(floor((epoch_us({at}) - epoch_us({reg})) / 86400000000.0) AS BIGINT)"


def contains_rules(x: str, rules, default: str = "0") -> str:
    whens = " ".join(
        "WHEN " + " OR ".join(f"strpos({x}, {_q(p)}) > 0" for p in pats) + f" THEN {_q(v) if isinstance(v, str) else v}"
        for pats, v in rules
    )
    return f"(CASE {whens} ELSE {default} END)"


def equals_rules(x: str, rules, default: str = "0") -> str:
    whens = " ".join(f"WHEN {x} IN ({_list(pats)}) THEN {v}" for pats, v in rules)
    return f"(CASE {whens} ELSE {default} END)"


def grade(x: str) -> str:
    return contains_rules(f"translate({x}, '0123', 'ABCD')", presets.CUSTOMS_GRADE_RULES)


def number(x: str) -> str:
    s = f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"
    shape = "^[+-]?((\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?|(?i:nan|inf|infinity))$"
    return f"(CASE WHEN regexp_matches({s}, '{shape}') THEN try_cast({s} AS DOUBLE) END)"


def band(x: str, bands=presets.CAPITAL_BANDS_OBSERVED) -> str:
    n = number(x)
    edges = " ".join(f"WHEN {n} <= {e} THEN {c}" for e, c in bands)
    return f"(CASE WHEN {n} IS NULL THEN 0 WHEN isnan({n}) THEN 10 WHEN {n} = 0 THEN 0 {edges} ELSE 10 END)"


def norm_type(x: str) -> str:
    return f"replace(translate({x}, '()', '（）'), '台港澳', '港澳台')"


def nulled(x: str, tokens) -> str:
    return f"(CASE WHEN {x} IN ({_list(tokens)}) THEN NULL ELSE {x} END)"


def keyed(spec: SourceSpec) -> str:
    return (
        f"SELECT {', '.join(spec.columns)} FROM {spec.name} WHERE company_name IS DISTINCT FROM 'company_name' "
        f"AND chanle_id IS NOT NULL AND company_name IS NOT NULL AND company_name NOT IN ('', '暂无')"
    )


def distinct_rows(spec: SourceSpec, restrict: bool = False) -> str:
    cols = [ts(c) + f" AS {c}" if c == spec.time_column else c for c in spec.columns]
    where = f" WHERE chanle_id IN (SELECT chanle_id FROM ({CLEAN_MASTER}))" if restrict else ""
    return f"SELECT DISTINCT {', '.join(cols)} FROM ({keyed(spec)}){where}"


def order_by(spec: SourceSpec) -> str:
    rest = ", ".join(f"{c} ASC NULLS FIRST" for c in spec.own_columns)
    return f"{spec.time_column} DESC NULLS LAST, chanle_id ASC NULLS FIRST, company_name ASC NULLS FIRST, {rest}"


def newest(rows: str, key: str, spec: SourceSpec) -> str:
    cols = ", ".join(spec.columns)
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order_by(spec)}) AS _rn "
        f"FROM ({rows})) WHERE _rn = 1"
    )


def cascade(spec: SourceSpec, restrict: bool = False) -> str:
    return newest(newest(distinct_rows(spec, restrict), "company_name", spec), "chanle_id", spec)


def cleaned(rows: str, spec: SourceSpec) -> str:
    t = spec.time_column
    mode = (
        f"(SELECT {t} FROM (SELECT {t}, count(*) AS n FROM ({rows}) WHERE {t} IS NOT NULL GROUP BY {t}) "
        f"ORDER BY n DESC, {t} ASC LIMIT 1)"
    )
    cols = [
        f"coalesce({t}, {mode}) AS {t}" if c == t else (c if c == "chanle_id" else f"{nulled(c, presets.MISSING_TOKENS)} AS {c}")
        for c in spec.columns
    ]
    return f"SELECT {', '.join(cols)} FROM ({rows})"


CLEAN_MASTER = cleaned(cascade(REGISTRY), REGISTRY)


def attribute_latest(spec: SourceSpec) -> str:
    rows = cascade(spec, restrict=True)
    cols = ", ".join(f"{nulled(c, presets.MISSING_TOKENS)} AS {c}" for c in spec.own_columns)
    return f"SELECT chanle_id, {cols} FROM ({rows})"


def event_rows(spec: SourceSpec, restrict: bool = True) -> str:
    cols = ", ".join(
        c if c in ("chanle_id", spec.time_column) else f"{nulled(c, presets.MISSING_TOKENS)} AS {c}"
        for c in spec.columns
    )
    return f"SELECT {cols} FROM ({distinct_rows(spec, restrict)})"


def event_winners(spec: SourceSpec) -> str:
    """The newest event row of each company name, with the name's number of rows."""
    per_name = (
        f"SELECT *, count(*) OVER (PARTITION BY company_name) AS {spec.count_column}, "
        f"row_number() OVER (PARTITION BY company_name ORDER BY {order_by(spec)}) AS _rn FROM ({event_rows(spec)})"
    )
    return f"SELECT * FROM ({per_name}) WHERE _rn = 1"


def event_summary(spec: SourceSpec) -> str:
    own = ", ".join(spec.own_columns)
    winners = event_winners(spec)
    per_id = (
        f"SELECT chanle_id, {own}, {spec.count_column} FROM (SELECT *, row_number() OVER (PARTITION BY chanle_id "
        f"ORDER BY {order_by(spec)}) AS _rid FROM ({winners})) WHERE _rid = 1"
    )
    return per_id


def profiles_by_name() -> str:
    cols, joins = ["m.*"], ""
    for i, spec in enumerate(ATTRIBUTES):
        joins += f" LEFT JOIN ({cleaned(cascade(spec, restrict=True), spec)}) a{i} ON m.company_name = a{i}.company_name"
        cols += [f"a{i}.{c}" for c in spec.own_columns]
    for i, spec in enumerate(EVENTS):
        joins += f" LEFT JOIN ({event_winners(spec)}) e{i} ON m.company_name = e{i}.company_name"
        cols += [f"e{i}.{c}" for c in spec.own_columns]
        cols.append(f"coalesce(e{i}.{spec.count_column}, 0) AS {spec.count_column}")
    return f"SELECT {', '.join(cols)} FROM ({CLEAN_MASTER}) m{joins}"


def profiles() -> str:
    cols = ["m.*"]
    joins = ""
    for i, spec in enumerate(ATTRIBUTES):
        joins += f" LEFT JOIN ({attribute_latest(spec)}) a{i} ON m.chanle_id = a{i}.chanle_id"
        cols += [f"a{i}.{c}" for c in spec.own_columns]
    for i, spec in enumerate(EVENTS):
        joins += f" LEFT JOIN ({event_summary(spec)}) e{i} ON m.chanle_id = e{i}.chanle_id"
        cols += [f"e{i}.{c}" for c in spec.own_columns]
        cols.append(f"coalesce(e{i}.{spec.count_column}, 0) AS {spec.count_column}")
    return f"SELECT {', '.join(cols)} FROM ({CLEAN_MASTER}) m{joins}"


INDUSTRY_LOOKUP = (
    "WITH kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY "
    "category_code ASC NULLS LAST, main_category ASC NULLS LAST) AS _rn FROM economic_category) WHERE _rn = 1), "
    "codes AS (SELECT main_category, CAST(row_number() OVER (ORDER BY main_category) AS INTEGER) AS category_class "
    "FROM (SELECT DISTINCT main_category FROM kept WHERE main_category IS NOT NULL)) "
    "SELECT k.category_code, k.category_name, k.main_category, c.category_class FROM kept k "
    "LEFT JOIN codes c ON k.main_category = c.main_category"
)
TYPE_LOOKUP = (
    "WITH n AS (SELECT translate(company_type_name, '()', '（）') AS company_type_name, company_main_type_name "
    "FROM company_type_standard), kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "
    "company_type_name ORDER BY company_main_type_name ASC NULLS LAST) AS _rn FROM n) WHERE _rn = 1), "
    "codes AS (SELECT company_main_type_name, CAST(row_number() OVER (ORDER BY company_main_type_name) AS INTEGER) "
    "AS type_class FROM (SELECT DISTINCT company_main_type_name FROM kept WHERE company_main_type_name IS NOT NULL)) "
    "SELECT k.company_type_name, k.company_main_type_name, c.type_class FROM kept k "
    "LEFT JOIN codes c ON k.company_main_type_name = c.company_main_type_name"
)
DISTRICT_LOOKUP = (
    "WITH d AS (SELECT DISTINCT district_symbol, district_name FROM district_codes "
    "WHERE district_symbol IS NOT NULL OR district_name IS NOT NULL), "
    "codes AS (SELECT district_name, CAST(row_number() OVER (ORDER BY district_name) AS INTEGER) AS district_class "
    "FROM (SELECT DISTINCT district_name FROM d WHERE district_name IS NOT NULL)), "
    "p AS (SELECT CASE WHEN length(d.district_symbol) = 6 THEN substr(d.district_symbol, 1, 4) END AS prefix, "
    "d.district_symbol, d.district_name, c.district_class FROM d LEFT JOIN codes c ON d.district_name = c.district_name) "
    "SELECT prefix, district_symbol, district_name, district_class FROM (SELECT *, row_number() OVER (PARTITION BY "
    "prefix ORDER BY district_symbol ASC, district_name ASC NULLS LAST) AS _rn FROM p WHERE prefix IS NOT NULL) "
    "WHERE _rn = 1"
)
VALID_PREFIX = (
    "(CASE WHEN length(substr(company_area_code, 1, 4)) = 4 AND NOT regexp_matches(company_area_code, '^[\\s　]') "
    "THEN substr(company_area_code, 1, 4) END)"
)


def features(preset: str = "observed") -> str:
    rules = presets.preset(preset)
    p = f"SELECT * FROM ({profiles()})"
    text_cols = list(REGISTRY.own_columns) + [c for s in ATTRIBUTES + EVENTS for c in s.own_columns]
    cleaned_p = "SELECT chanle_id, company_name, gather_time, " + ", ".join(
        f"{nulled(c, presets.PLACEHOLDER_TOKENS)} AS {c}" for c in text_cols
    ) + ", " + ", ".join(s.count_column for s in EVENTS) + f" FROM ({p})"

    def flag(c: str) -> str:
        return f"CAST(CASE WHEN {c} IS NULL OR {c} IN ({_list(presets.ALL_NULL_TOKENS)}) THEN 0 ELSE 1 END AS INTEGER)"

    return (
        "SELECT q.chanle_id, q.company_name, "
        f"CAST({contains_rules('q.company_operat_state', rules['operating_state'])} AS INTEGER) AS company_operat_state, "
        f"CAST({grade('q.business_level')} AS INTEGER) AS business_level, "
        f"CAST({contains_rules('q.company_annual_report', rules['annual_report'])} AS INTEGER) AS company_annual_report, "
        f"CAST({contains_rules('q.company_cancellate_no', presets.CUSTOMS_STATUS_RULES)} AS INTEGER) AS company_cancellate_no, "
        f"CAST({contains_rules('q.company_credit_level', presets.CREDIT_LEVEL_RULES)} AS INTEGER) AS company_credit_level, "
        "q.business_change_num, q.senior_manager_num, q.outbound_investment_num, "
        f"CAST({equals_rules('q.execute_type', presets.DEBTOR_TYPE_RULES)} AS INTEGER) AS execute_type, "
        f"CAST({contains_rules('q.execute_perform', presets.DEBT_PERFORMANCE_RULES)} AS INTEGER) AS execute_perform, "
        "q.execute_persons_num, "
        f"{age(repair('q.company_registration_time'), 'q.gather_time')} AS exist_days, "
        "i.category_class, d.district_class, "
        f"CAST({band('q.company_regis_capital', rules['capital_bands'])} AS INTEGER) AS company_regis_capital_class, "
        "t.type_class, "
        f"{flag('q.company_email')} AS is_email, {flag('q.company_telephone')} AS is_telephone, "
        f"{flag('q.company_web_site_url')} AS is_web_site "
        f"FROM ({cleaned_p}) q "
        f"LEFT JOIN ({INDUSTRY_LOOKUP}) i ON q.company_industry = i.category_name "
        f"LEFT JOIN ({DISTRICT_LOOKUP}) d ON {VALID_PREFIX.replace('company_area_code', 'q.company_area_code')} = d.prefix "
        f"LEFT JOIN ({TYPE_LOOKUP}) t ON {norm_type('q.company_type')} = t.company_type_name"
    )


def history() -> str:
    spec, t = REGISTRY, REGISTRY.time_column
    state = ("company_name", *spec.own_columns)
    cols = ", ".join(f"{nulled(c, presets.MISSING_TOKENS)} AS {c}" for c in state)
    order = ", ".join(f"{c} NULLS FIRST" for c in state)
    differs = " OR ".join(f"lag({c}) OVER w IS DISTINCT FROM {c}" for c in ("chanle_id", *state))
    firsts = ", ".join(f"arg_min_null({c}, {t}) AS {c}" for c in state)
    return (
        f"WITH r AS (SELECT chanle_id, {ts(t)} AS {t}, {cols} FROM ({keyed(spec)})), "
        f"o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY chanle_id, {t} ORDER BY {order}) AS _rn FROM r "
        f"WHERE {t} IS NOT NULL) WHERE _rn = 1), "
        f"c AS (SELECT *, CASE WHEN {differs} THEN 1 ELSE 0 END AS _opens FROM o WINDOW w AS (PARTITION BY chanle_id ORDER BY {t})), "
        f"n AS (SELECT *, sum(_opens) OVER (PARTITION BY chanle_id ORDER BY {t}) AS _run FROM c), "
        f"p AS (SELECT chanle_id, {firsts}, min({t}) AS valid_from, count(*) AS n_times FROM n GROUP BY chanle_id, _run) "
        f"SELECT chanle_id, {', '.join(state)}, valid_from, lead(valid_from) OVER (PARTITION BY chanle_id ORDER BY valid_from) "
        "AS valid_to, n_times FROM p"
    )


def representativeness() -> str:
    from firmscope.operators.features import FEATURES

    cells = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value, company_name IN (SELECT company_name FROM l) AS part FROM f"
        for f in FEATURES)
    return (
        f"WITH f AS MATERIALIZED ({features()}), l AS MATERIALIZED ({LABELS}), c AS MATERIALIZED ({cells}), "
        "n AS (SELECT feature, count(*) AS r_all, count(value) AS v_all, count(*) FILTER (WHERE part) AS r_part, "
        "count(value) FILTER (WHERE part) AS v_part FROM c GROUP BY feature), "
        "s AS (SELECT DISTINCT feature, value, sum(1) OVER w AS below_all, coalesce(sum(1) FILTER (WHERE part) OVER w, 0) AS "
        "below_part FROM c WHERE value IS NOT NULL WINDOW w AS (PARTITION BY feature ORDER BY value)) "
        "SELECT n.feature, 1 - v_part / nullif(r_part, 0) AS null_share_labelled, 1 - v_all / nullif(r_all, 0) AS "
        "null_share_all, max(abs(below_part / nullif(v_part, 0) - below_all / nullif(v_all, 0))) AS distance "
        "FROM n LEFT JOIN s ON n.feature = s.feature GROUP BY ALL"
    )


def changed_since(cutoff: str) -> str:
    from firmscope.operators.features import FEATURES

    earlier = ", ".join(
        f"{s.name} AS (SELECT * FROM main.{s.name} WHERE {ts(s.time_column)} < TIMESTAMP '{cutoff}')" for s in COMPANY_TABLES)
    names = ", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in ("company_name", *FEATURES))
    return (
        f"WITH b AS MATERIALIZED (WITH {earlier} {features()}), a AS MATERIALIZED ({features()}), "
        "d AS (SELECT coalesce(a.chanle_id, b.chanle_id) AS chanle_id, coalesce(a.company_name, b.company_name) AS company_name, "
        "CASE WHEN a.chanle_id IS NULL THEN 'gone' WHEN b.chanle_id IS NULL THEN 'new' ELSE 'changed' END AS change, "
        f"list_filter([{names}], lambda x: x IS NOT NULL) AS changed FROM a FULL JOIN b ON a.chanle_id = b.chanle_id) "
        "SELECT chanle_id, company_name, change, CASE WHEN change = 'changed' THEN changed ELSE [] END AS changed_columns "
        "FROM d WHERE change <> 'changed' OR len(changed) > 0"
    )


LABELS = (
    "SELECT string_split(line, '_')[1] AS company_name, "
    "CAST(regexp_extract(string_split(line, '_')[3], '([0-9]+)', 1) AS DOUBLE) AS label FROM score_labels "
    "WHERE len(string_split(line, '_')) >= 3 AND regexp_matches(string_split(line, '_')[3], '[0-9]')"
)


def labelled() -> str:
    return f"SELECT f.*, l.label FROM ({LABELS}) l JOIN ({features()}) f ON l.company_name = f.company_name"


def _quality(spec: SourceSpec) -> str:
    parts = []
    for c in spec.columns:
        if c == "chanle_id":
            parts.append(
                f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                f"count(*) - count({c}) AS n_null, 0 AS n_empty, 0 AS n_placeholder, 0 AS n_padded FROM {spec.name}"
            )
        else:
            parts.append(
                f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                f"count(*) - count({c}) AS n_null, count(*) FILTER (WHERE {c} = '') AS n_empty, "
                f"count(*) FILTER (WHERE {c} IN ({_list(presets.REPORTED_PLACEHOLDERS)})) AS n_placeholder, "
                f"count(*) FILTER (WHERE {c} <> '' AND regexp_matches({c}, '^{WS}|{WS}$')) AS n_padded "
                f"FROM {spec.name}"
            )
    return " UNION ALL ".join(parts)


def _unparseable(spec: SourceSpec) -> str:
    rows = f"(SELECT * FROM {spec.name} WHERE company_name IS DISTINCT FROM 'company_name' AND chanle_id IS NOT NULL " \
           f"AND company_name IS NOT NULL AND company_name NOT IN ('', '暂无'))"
    checks = {spec.time_column: ts}
    if "company_registration_time" in spec.columns:
        checks["company_registration_time"] = repair
    if "change_time" in spec.columns:
        checks["change_time"] = repair
    if "company_regis_capital" in spec.columns:
        checks["company_regis_capital"] = number
    parts = []
    for c, rule in checks.items():
        failed = f"{c} IS NOT NULL AND {rule(c)} IS NULL"
        parts.append(
            f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, count({c}) AS n_values, "
            f"count(*) FILTER (WHERE {failed}) AS n_failed, min({c}) FILTER (WHERE {failed}) AS example FROM {rows}"
        )
    return " UNION ALL ".join(parts)


def _quarantine(spec: SourceSpec) -> str:
    reason = (
        "CASE WHEN company_name IS NOT DISTINCT FROM 'company_name' THEN 'header_echo' "
        "WHEN chanle_id IS NULL OR company_name IS NULL OR company_name IN ('', '暂无') THEN 'null_key' END"
    )
    return (
        f"SELECT '{spec.name}' AS table_name, reason, count(*) AS n_rows FROM (SELECT {reason} AS reason "
        f"FROM {spec.name}) WHERE reason IS NOT NULL GROUP BY reason"
    )


def _distinct_values(table: str, col: str, expr: str, out: str) -> str:
    return f"SELECT {col}, {expr} AS {out} FROM (SELECT DISTINCT {col} FROM {table})"


def _build() -> dict[str, str]:
    m = REGISTRY
    master_cols = ", ".join(m.columns)
    q: dict[str, str] = {}
    q["master_row_count"] = "SELECT count(*) AS n_rows FROM company_registry"
    q["drop_header_echoes"] = (
        f"SELECT {master_cols} FROM company_registry WHERE company_name IS DISTINCT FROM 'company_name'"
    )
    q["require_company_keys"] = keyed(m)
    q["parse_gather_times"] = _distinct_values("company_registry", "gather_time", ts("gather_time"),
                                               "gather_time_parsed")
    q["distinct_projected_rows"] = distinct_rows(m)
    q["sort_by_recency"] = "SELECT " + ", ".join(
        ts(c) + f" AS {c}" if c == "gather_time" else c for c in m.columns
    ) + f" FROM ({keyed(m)})"
    q["normalize_missing_tokens"] = "SELECT " + ", ".join(
        c if c == "chanle_id" else f"{nulled(c, presets.ALL_NULL_TOKENS)} AS {c}" for c in m.columns
    ) + " FROM company_registry"
    q["latest_record_per_company"] = newest(distinct_rows(m), "company_name", m)
    q["dedup_name_then_id"] = cascade(m)
    q["impute_gather_time_mode"] = (
        f"WITH d AS ({cascade(m)}) SELECT (SELECT gather_time FROM (SELECT gather_time, count(*) AS n FROM d "
        "WHERE gather_time IS NOT NULL GROUP BY gather_time) ORDER BY n DESC, gather_time ASC LIMIT 1) AS imputed_time, "
        "(SELECT count(*) FROM d WHERE gather_time IS NULL) AS n_filled"
    )
    q["clean_master_records"] = CLEAN_MASTER
    for name, spec in (("clean_contact_records", CONTACT), ("clean_customs_rating_records", CUSTOMS_RATING),
                       ("clean_customs_credit_records", CUSTOMS_CREDIT)):
        q[name] = cleaned(cascade(spec), spec)
    q["clean_execute_records"] = cleaned(distinct_rows(EXECUTE_PERSONS), EXECUTE_PERSONS)
    q["quarantine_rejected_rows"] = " UNION ALL ".join(_quarantine(s) for s in COMPANY_TABLES)
    q["repair_registration_dates"] = _distinct_values(
        "company_registry", "company_registration_time", repair("company_registration_time"), "registration_time"
    )
    q["normalize_company_type_text"] = _distinct_values(
        "company_registry", "company_type", norm_type("company_type"), "company_type_normalized"
    )
    q["classify_company_type"] = _distinct_values(
        "company_registry", "company_type",
        contains_rules(norm_type("company_type"), presets.COMPANY_TYPE_RULES, norm_type("company_type")), "main_type"
    )
    q["area_prefix"] = _distinct_values("company_registry", "company_area_code", "substr(company_area_code, 1, 4)",
                                        "area_prefix")
    q["band_registered_capital"] = _distinct_values(
        "company_registry", "company_regis_capital", f"CAST({band('company_regis_capital')} AS INTEGER)",
        "company_regis_capital_class"
    )
    q["code_operating_state"] = _distinct_values(
        "company_registry", "company_operat_state",
        f"CAST({contains_rules('company_operat_state', presets.OPERATING_STATE_RULES)} AS INTEGER)", "state_code"
    )
    q["code_debtor_type"] = _distinct_values(
        "execute_persons", "execute_type", f"CAST({equals_rules('execute_type', presets.DEBTOR_TYPE_RULES)} AS INTEGER)",
        "execute_type_code"
    )
    q["code_debt_performance"] = _distinct_values(
        "execute_persons", "execute_perform",
        f"CAST({contains_rules('execute_perform', presets.DEBT_PERFORMANCE_RULES)} AS INTEGER)", "execute_perform_code"
    )
    q["code_annual_report"] = _distinct_values(
        "customs_credit", "company_annual_report",
        f"CAST({contains_rules('company_annual_report', presets.ANNUAL_REPORT_RULES)} AS INTEGER)", "annual_report_code"
    )
    q["code_customs_status"] = _distinct_values(
        "customs_credit", "company_cancellate_no",
        f"CAST({contains_rules('company_cancellate_no', presets.CUSTOMS_STATUS_RULES)} AS INTEGER)", "cancellate_code"
    )
    q["code_credit_level"] = _distinct_values(
        "customs_credit", "company_credit_level",
        f"CAST({contains_rules('company_credit_level', presets.CREDIT_LEVEL_RULES)} AS INTEGER)", "credit_level_code"
    )
    q["code_customs_grade"] = _distinct_values(
        "customs_rating", "business_level", f"CAST({grade('business_level')} AS INTEGER)", "business_level_code"
    )
    q["coded_industry_lookup"] = INDUSTRY_LOOKUP
    q["coded_company_type_lookup"] = TYPE_LOOKUP
    q["coded_district_lookup"] = DISTRICT_LOOKUP
    q["lookup_industry_class"] = (
        f"SELECT m.chanle_id, m.company_name, m.company_industry, i.category_class FROM ({CLEAN_MASTER}) m "
        f"LEFT JOIN ({INDUSTRY_LOOKUP}) i ON m.company_industry = i.category_name"
    )
    q["lookup_district_class"] = (
        f"SELECT m.chanle_id, m.company_name, substr(m.company_area_code, 1, 4) AS area_prefix, d.district_class "
        f"FROM ({CLEAN_MASTER}) m LEFT JOIN ({DISTRICT_LOOKUP}) d "
        f"ON {VALID_PREFIX.replace('company_area_code', 'm.company_area_code')} = d.prefix"
    )
    q["lookup_type_class"] = (
        f"SELECT m.chanle_id, m.company_name, {norm_type('m.company_type')} AS company_type_normalized, t.type_class "
        f"FROM ({CLEAN_MASTER}) m LEFT JOIN ({TYPE_LOOKUP}) t ON {norm_type('m.company_type')} = t.company_type_name"
    )
    q["lookup_prefix_district_name"] = (
        "WITH c AS (SELECT DISTINCT company_area_code FROM company_registry), "
        "n AS (SELECT prefix, district_name FROM (SELECT substr(district_symbol, 1, 4) AS prefix, district_name, "
        "row_number() OVER (PARTITION BY substr(district_symbol, 1, 4) ORDER BY district_symbol, district_name) AS _rn "
        "FROM district_codes WHERE district_symbol IS NOT NULL AND district_name IS NOT NULL) WHERE _rn = 1) "
        "SELECT c.company_area_code, substr(c.company_area_code, 1, 4) AS area_prefix, n.district_name FROM c "
        "LEFT JOIN n ON regexp_matches(substr(c.company_area_code, 1, 4), '^[0-9]{4}$') "
        "AND substr(c.company_area_code, 1, 4) = n.prefix"
    )
    q["restrict_satellites_to_master"] = " UNION ALL ".join(
        f"SELECT '{s.name}' AS table_name, count(*) FILTER (WHERE chanle_id IN (SELECT chanle_id FROM ({CLEAN_MASTER}))) "
        f"AS n_kept, count(*) FILTER (WHERE chanle_id IS NULL OR chanle_id NOT IN (SELECT chanle_id FROM "
        f"({CLEAN_MASTER}))) AS n_dropped FROM {s.name}"
        for s in SATELLITES
    )
    q["event_counts_per_company"] = " UNION ALL ".join(
        f"SELECT '{s.source_label}' AS source, company_name, count(*) AS n FROM ({distinct_rows(s, True)}) "
        "GROUP BY company_name"
        for s in EVENTS
    )
    q["enrich_contact_latest"] = (
        f"SELECT m.chanle_id, m.company_name, c.company_email, c.company_telephone, c.company_web_site_url "
        f"FROM ({CLEAN_MASTER}) m LEFT JOIN ({attribute_latest(CONTACT)}) c ON m.chanle_id = c.chanle_id"
    )
    q["enrich_execute_latest"] = (
        f"SELECT m.chanle_id, m.company_name, coalesce(e.execute_persons_num, 0) AS execute_persons_num, "
        f"CAST({equals_rules('e.execute_type', presets.DEBTOR_TYPE_RULES)} AS INTEGER) AS execute_type, "
        f"CAST({contains_rules('e.execute_perform', presets.DEBT_PERFORMANCE_RULES)} AS INTEGER) AS execute_perform "
        f"FROM ({CLEAN_MASTER}) m LEFT JOIN ({event_summary(EXECUTE_PERSONS)}) e ON m.chanle_id = e.chanle_id"
    )

    def flag(c: str) -> str:
        return f"CAST(CASE WHEN {c} IS NULL OR {c} IN ({_list(presets.ALL_NULL_TOKENS)}) THEN 0 ELSE 1 END AS INTEGER)"

    q["contact_presence_flags"] = (
        f"SELECT chanle_id, company_name, {flag('company_email')} AS is_email, {flag('company_telephone')} AS "
        f"is_telephone, {flag('company_web_site_url')} AS is_web_site FROM ({q['enrich_contact_latest']})"
    )
    q["company_age_days"] = (
        f"SELECT chanle_id, company_name, {age(repair('company_registration_time'), 'gather_time')} AS exist_days "
        f"FROM ({CLEAN_MASTER})"
    )
    q["assemble_company_profiles"] = profiles()
    q["assemble_profiles_by_name"] = profiles_by_name()
    q["corrected_preset_features"] = features("corrected")
    q["build_registry_history"] = history()
    q["label_representativeness"] = representativeness()
    q["find_companies_to_rescore"] = changed_since("2018-01-01 00:00:00")
    q["build_company_features"] = features()
    q["source_quality_report"] = " UNION ALL ".join(_quality(s) for s in COMPANY_TABLES)
    q["unparseable_value_report"] = " UNION ALL ".join(_unparseable(s) for s in COMPANY_TABLES)
    q["duplicate_name_report"] = (
        f"SELECT company_name, count(*) AS n_ids, list_sort(list(chanle_id)) AS ids FROM (SELECT DISTINCT "
        f"company_name, chanle_id FROM ({keyed(m)})) GROUP BY company_name HAVING count(*) >= 2"
    )
    q["record_version_history"] = (
        f"SELECT chanle_id, count(*) AS n_versions, count(DISTINCT company_name) AS n_names, min(gather_time) AS "
        f"first_seen, max(gather_time) AS last_seen, count(*) FILTER (WHERE gather_time IS NULL) AS n_untimed "
        f"FROM ({distinct_rows(m)}) GROUP BY chanle_id"
    )
    q["business_changes_monthly"] = (
        f"SELECT CAST(date_trunc('month', {repair('change_time')}) AS DATE) AS month, count(*) AS n_changes, "
        f"count(DISTINCT company_name) AS n_companies FROM ({distinct_rows(BUSINESS_CHANGES)}) GROUP BY 1"
    )
    q["feature_summary_by_industry"] = (
        "SELECT category_class, count(*) AS n_companies, avg(exist_days) AS avg_exist_days, "
        "avg(company_regis_capital_class) AS avg_capital_class, avg(CASE WHEN execute_persons_num > 0 THEN 1.0 ELSE "
        "0.0 END) AS share_with_debts, avg(CASE WHEN company_operat_state = 5 THEN 1.0 ELSE 0.0 END) AS "
        f"share_operating, sum(business_change_num) AS total_changes FROM ({features()}) GROUP BY category_class"
    )
    q["parse_score_labels"] = LABELS
    q["reject_label_lines"] = (
        "SELECT line, CASE WHEN len(string_split(line, '_')) < 3 THEN 'too_few_fields' ELSE 'no_digits' END AS reason "
        "FROM score_labels WHERE len(string_split(line, '_')) < 3 OR NOT regexp_matches(string_split(line, '_')[3], "
        "'[0-9]')"
    )
    q["join_labels_to_features"] = f"SELECT chanle_id, company_name, label FROM ({labelled()})"
    q["exist_days_statistics"] = (
        f"SELECT avg(exist_days) AS exist_days_mean, CAST(min(exist_days) AS DOUBLE) AS exist_days_min, "
        f"CAST(max(exist_days) AS DOUBLE) AS exist_days_max FROM ({labelled()})"
    )
    stats = f"(SELECT avg(exist_days) AS mu, min(exist_days) AS lo, max(exist_days) AS hi FROM ({labelled()}))"
    imputed = "coalesce(CAST(l.exist_days AS DOUBLE), s.mu, 0.0)"
    scaled = f"coalesce(CASE WHEN s.hi <> s.lo THEN ({imputed} - s.lo) / (s.hi - s.lo) END, 0.0)"
    q["impute_exist_days"] = (
        f"SELECT l.chanle_id, l.company_name, l.label, {imputed} AS exist_days FROM ({labelled()}) l, {stats} s"
    )
    q["scale_exist_days"] = (
        f"SELECT l.chanle_id, l.company_name, l.label, {scaled} AS exist_days_scaled FROM ({labelled()}) l, {stats} s"
    )
    from firmscope.operators.features import FEATURES

    feats = ", ".join(
        f"{scaled} AS exist_days" if f == "exist_days" else f"CAST(coalesce(l.{f}, 0) AS DOUBLE) AS {f}"
        for f in FEATURES
    )
    q["training_feature_set"] = f"SELECT l.company_name, l.label, {feats} FROM ({labelled()}) l, {stats} s"
    q["investee_links"] = (
        f"WITH m AS ({CLEAN_MASTER}), inv AS (SELECT DISTINCT chanle_id, investment_company_name FROM "
        f"({distinct_rows(OUTBOUND_INVESTMENTS, True)}) WHERE investment_company_name IS NOT NULL), "
        "t AS (SELECT inv.chanle_id, inv.investment_company_name, m.chanle_id AS target FROM inv LEFT JOIN m "
        "ON inv.investment_company_name = m.company_name), "
        "o AS (SELECT chanle_id, count(*) AS n_investees, count(target) AS n_known_investees FROM t GROUP BY chanle_id), "
        "i AS (SELECT target AS chanle_id, count(DISTINCT chanle_id) AS n_investors FROM t WHERE target IS NOT NULL "
        "AND target <> chanle_id GROUP BY target) "
        "SELECT m.chanle_id, m.company_name, coalesce(o.n_investees, 0) AS n_investees, coalesce(o.n_known_investees, 0) "
        "AS n_known_investees, coalesce(i.n_investors, 0) AS n_investors FROM m LEFT JOIN o ON m.chanle_id = o.chanle_id "
        "LEFT JOIN i ON m.chanle_id = i.chanle_id"
    )
    q["satellite_coverage"] = " UNION ALL ".join(
        f"SELECT '{s.name}' AS table_name, count(*) AS n_covered, (SELECT count(*) FROM ({CLEAN_MASTER})) AS "
        f"n_companies, count(*) / (SELECT count(*) FROM ({CLEAN_MASTER}))::DOUBLE AS share_covered FROM "
        f"({attribute_latest(s) if s.kind == 'attribute' else f'SELECT DISTINCT chanle_id FROM ({event_rows(s)})'})"
        for s in SATELLITES
    )
    q["stage_audit"] = " UNION ALL ".join(_stages(spec) for spec in COMPANY_TABLES)
    q["ingest_registry_sources"] = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS n_rows, {len(spec.columns)} AS n_columns FROM {name}"
        for name, spec in CATALOG.items()
    )
    return q


def _stages(spec: SourceSpec) -> str:
    satellite = spec is not REGISTRY
    header = f"SELECT * FROM {spec.name} WHERE company_name IS DISTINCT FROM 'company_name'"
    parts = [
        f"SELECT '{spec.name}' AS table_name, 'raw' AS stage, count(*) AS n_rows FROM {spec.name}",
        f"SELECT '{spec.name}', 'header_dropped', count(*) FROM ({header})",
        f"SELECT '{spec.name}', 'keys_required', count(*) FROM ({keyed(spec)})",
    ]
    if satellite:
        parts.append(
            f"SELECT '{spec.name}', 'restricted', count(*) FROM ({keyed(spec)}) WHERE chanle_id IN "
            f"(SELECT chanle_id FROM ({CLEAN_MASTER}))"
        )
    parts.append(f"SELECT '{spec.name}', 'distinct', count(*) FROM ({distinct_rows(spec, satellite)})")
    survivors = distinct_rows(spec, satellite)
    if spec is REGISTRY or spec in ATTRIBUTES:
        survivors = cascade(spec, satellite)
        parts.append(f"SELECT '{spec.name}', 'deduplicated', count(*) FROM ({survivors})")
    t = spec.time_column
    parts.append(
        f"SELECT '{spec.name}', 'time_imputed', CASE WHEN count({t}) > 0 THEN count(*) FILTER (WHERE {t} IS NULL) "
        f"ELSE 0 END FROM ({survivors})"
    )
    return " UNION ALL ".join(parts)


REFERENCE_SQL: dict[str, str] = _build()
