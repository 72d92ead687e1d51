"""Fragments shared by the DuckDB reference SQL of the jobs (used in tests)."""

# Calendar date written at the start of a timestamp text, as DuckDB SQL.
def written_date_sql(col: str) -> str:
    s = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_matches({s}, '(?s)^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?$') "
        f"THEN CAST(try_strptime(substr({s}, 1, 10), '%Y-%m-%d') AS DATE) END)"
    )


NUMERIC = ["amount", "distance_from_home", "transaction_hour"]
CATEGORICAL = [
    "merchant_category", "merchant_type", "currency", "country", "city",
    "city_size", "card_type", "device", "channel",
]
BOOLEAN = ["card_present", "high_risk_merchant", "weekend_transaction"]
# The 15 features in record order (the order margins are summed in).
FEATURE_ORDER = [
    "merchant_category", "merchant_type", "amount", "currency", "country", "city", "city_size",
    "card_type", "card_present", "device", "channel", "distance_from_home", "high_risk_merchant",
    "transaction_hour", "weekend_transaction",
]


def numeric_stats_sql(table: str = "labelled_txns") -> str:
    """(feature, mean, std) of the numeric features, zero deviation counted as 1."""
    parts = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, avg(CAST({f} AS DOUBLE)) AS m, stddev_pop(CAST({f} AS DOUBLE)) AS s FROM {table}"
        for f in NUMERIC
    )
    return (
        "SELECT feature, CASE WHEN m IS NULL THEN 0.0 ELSE m END AS mean, "
        "CASE WHEN m IS NULL OR s IS NULL OR s = 0 THEN 1.0 ELSE s END AS std "
        f"FROM ({parts})"
    )


def vocabulary_sql(table: str = "labelled_txns") -> str:
    """(feature, value, index) of every distinct non-null categorical value."""
    parts = " UNION ALL ".join(
        f"SELECT DISTINCT '{f}' AS feature, {f} AS value FROM {table} WHERE {f} IS NOT NULL" for f in CATEGORICAL
    )
    return (
        "SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS index "
        f"FROM ({parts})"
    )


def fitted_features_sql(table: str, keep: list[str]) -> str:
    """Rows of ``table`` with the 15 features prepared from labelled statistics (prefixed f_)."""
    stats = numeric_stats_sql()
    vocab = vocabulary_sql()
    joins = " ".join(
        f"LEFT JOIN (SELECT value, index FROM vocab WHERE feature = '{f}') v_{f} ON t.{f} = v_{f}.value" for f in CATEGORICAL
    )
    numeric = ", ".join(
        f"coalesce((CAST(t.{f} AS DOUBLE) - (SELECT mean FROM stats WHERE feature = '{f}')) / "
        f"(SELECT std FROM stats WHERE feature = '{f}'), 0.0) AS f_{f}"
        for f in NUMERIC
    )
    codes = ", ".join(
        f"coalesce(v_{f}.index, (SELECT count(*) FROM vocab WHERE feature = '{f}')) AS f_{f}" for f in CATEGORICAL
    )
    bools = ", ".join(f"CASE WHEN t.{f} THEN 1 ELSE 0 END AS f_{f}" for f in BOOLEAN)
    kept = ", ".join(f"t.{c}" for c in keep)
    return (
        f"WITH stats AS ({stats}), vocab AS ({vocab}) "
        f"SELECT {kept}, {numeric}, {codes}, {bools} FROM {table} t {joins}"
    )


def model_weights_sql() -> str:
    """One row per model: intercept b and one weight column w_<feature> per feature."""
    cols = ", ".join(
        f"coalesce(max(weight) FILTER (WHERE feature = '{f}' AND role <> 'intercept'), 0.0) AS w_{f}" for f in FEATURE_ORDER
    )
    return (
        "SELECT model_name, coalesce(max(weight) FILTER (WHERE role = 'intercept'), 0.0) AS b, "
        f"{cols} FROM fraud_model GROUP BY model_name"
    )


def margin_sql(prefix: str) -> str:
    """intercept + sum of weight x prepared value, in record order."""
    terms = "".join(f" + w.w_{f} * CAST({prefix}{f} AS DOUBLE)" for f in FEATURE_ORDER)
    return f"(w.b{terms})"


def per_record_margin_sql(row: str = "t") -> str:
    """Per-record margin: only the booleans contribute."""
    terms = ""
    for f in FEATURE_ORDER:
        value = f"(CASE WHEN {row}.{f} THEN 1 ELSE 0 END)" if f in BOOLEAN else "0.0"
        terms += f" + w.w_{f} * CAST({value} AS DOUBLE)"
    return f"(w.b{terms})"
