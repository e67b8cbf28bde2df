"""Financial statements: cleaning statement cells, the wide account table,
ratios and the F-score.

The long layout (ticker, fiscal_year, account, value) is the stored form;
formulas pivot only the accounts they need with an explicit value list, so
the pivot needs no extra pass to discover its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantspark.functions.columns import fiscal_year_asof, flag, parse_number, safe_div, try_cast

# Suffix that expandable statement rows carry after their label.
EXPANDABLE_SUFFIX = "계산에 참여한 계정 펼치기"

# Annual tables of a statement page: income, balance sheet, cash flow.
ANNUAL_TABLES = (1, 3, 5)

# Statement labels used by the factor formulas and the account names they map to.
ACCOUNT_LABELS = {
    "지배주주순이익": "net_income",
    "자산": "assets",
    "영업활동으로인한현금흐름": "cfo",
    "영업활동현금흐름": "cfo",
    "장기차입금": "long_term_debt",
    "유동자산": "current_assets",
    "유동부채": "current_liabilities",
    "유상증자": "equity_issued",
    "매출총이익": "gross_profit",
    "매출액": "revenue",
    "자본": "equity",
    "법인세비용": "income_tax",
    "이자비용": "interest_expense",
    "부채": "liabilities",
    "현금및현금성자산": "cash",
    "비유동자산": "non_current_assets",
    "감가상각비": "depreciation",
}

ACCOUNTS = [
    "net_income", "assets", "cfo", "long_term_debt", "current_assets",
    "current_liabilities", "equity_issued", "gross_profit", "revenue", "equity",
    "income_tax", "interest_expense", "liabilities", "cash", "non_current_assets",
    "depreciation",
]

RATIOS = ["roa", "cfo", "accrual", "leverage", "liquidity", "margin", "turnover", "roe", "gpa"]


def _label_map():
    pairs = []
    for label, name in ACCOUNT_LABELS.items():
        pairs += [F.lit(label), F.lit(name)]
    return F.create_map(*pairs)


def latest_fetch_cells(cells: DataFrame) -> DataFrame:
    """Cells of each ticker's latest page fetch, exact copies collapsed.

    The latest fetch time per ticker is a partially aggregated ``max``, and
    cells are kept by a semi join on (ticker, fetched_at).  A ticker that was
    refetched very often therefore never gathers all of its cells in one
    task: older fetches are spread by their fetch time and dropped.
    """
    latest = cells.groupBy("ticker").agg(F.max("fetched_at").alias("fetched_at"))
    return cells.join(latest, ["ticker", "fetched_at"], "left_semi").distinct()


def annual_cells(cells: DataFrame) -> DataFrame:
    """Annual values of every account label from each ticker's latest fetch.

    Keeps the annual income, balance and cash-flow tables, strips the
    expandable-row suffix, keeps December periods, and for each label keeps
    only the first (table, row) where it appears, so an account listed in two
    tables (interest expense) is read from the income statement.  Returns
    (ticker, fiscal_year, label, value, fetched_at, table_no, row_no).
    """
    cur = latest_fetch_cells(cells).where(F.col("table_no").isin(*ANNUAL_TABLES))
    cur = cur.where(F.substring("period", 6, 2) == "12")
    cur = cur.withColumn("label", F.replace(F.col("account"), F.lit(EXPANDABLE_SUFFIX), F.lit("")))
    first = F.min(F.struct("table_no", "row_no")).over(Window.partitionBy("ticker", "label"))
    return (cur.withColumn("_first", first)
            .where(F.struct("table_no", "row_no") == F.col("_first"))
            .select("ticker", try_cast(F.substring("period", 1, 4), "int").alias("fiscal_year"), "label",
                    parse_number("value_text").alias("value"), "fetched_at", "table_no", "row_no"))


def annual_statements(cells: DataFrame) -> DataFrame:
    """Clean annual values of the accounts that the factor formulas use.

    Returns (ticker, fiscal_year, account, value, fetched_at).
    """
    named = annual_cells(cells).withColumn("account", F.element_at(_label_map(), F.col("label")))
    out = named.where(F.col("account").isNotNull()).select(
        "ticker", "fiscal_year", "account", "value", "fetched_at", "table_no", "row_no")
    # Two labels can map to one account (the two cash-flow labels); the
    # earlier position wins, as for a repeated label.
    pos = F.row_number().over(Window.partitionBy("ticker", "fiscal_year", "account")
                              .orderBy("table_no", "row_no"))
    return out.withColumn("_p", pos).where("_p = 1").drop("_p", "table_no", "row_no")


def failed_statement_tickers(cells: DataFrame, statements: DataFrame) -> DataFrame:
    """Tickers whose latest fetch yields no statement row, with a reason."""
    latest = latest_fetch_cells(cells).groupBy("ticker").agg(F.max("fetched_at").alias("fetched_at"))
    return (latest.join(statements.select("ticker").distinct(), "ticker", "left_anti")
            .withColumn("reason", F.lit("no_annual_accounts")))


def consolidate(statements: DataFrame) -> DataFrame:
    """One wide row per (ticker, fiscal_year) with the sixteen accounts as columns."""
    wide = (statements.groupBy("ticker", "fiscal_year")
            .pivot("account", ACCOUNTS).agg(F.first("value")))
    return wide.select("ticker", "fiscal_year", *[F.col(a).cast("double").alias(a) for a in ACCOUNTS])


def ratios(wide: DataFrame) -> DataFrame:
    """Same-year profitability, leverage, liquidity and efficiency ratios."""
    c = F.col
    roa = safe_div("net_income", "assets")
    cfo = safe_div("cfo", "assets")
    return wide.select(
        "ticker", "fiscal_year",
        roa.alias("roa"), cfo.alias("cfo"), (cfo - roa).alias("accrual"),
        safe_div("long_term_debt", "assets").alias("leverage"),
        safe_div("current_assets", "current_liabilities").alias("liquidity"),
        safe_div("gross_profit", "revenue").alias("margin"),
        safe_div("revenue", "assets").alias("turnover"),
        safe_div("net_income", "equity").alias("roe"),
        safe_div("gross_profit", "assets").alias("gpa"),
        c("equity_issued"))


def f_score(wide: DataFrame, as_of) -> DataFrame:
    """Piotroski's nine binary signals for the fiscal year that applies at ``as_of``.

    Year-on-year changes join fiscal year fy to fy - 1 for the same ticker;
    a plain ``lag`` would bridge a missing year.  A NULL comparison scores 0,
    except equity issuance, where no issuance recorded scores 1.
    """
    as_of_c = F.lit(as_of).cast("date")
    r = ratios(wide)
    fy = r.where(F.col("fiscal_year") == fiscal_year_asof(as_of_c))
    prev = r.select("ticker", (F.col("fiscal_year") + 1).alias("fiscal_year"),
                    *[F.col(x).alias(f"p_{x}") for x in RATIOS])
    j = fy.join(prev, ["ticker", "fiscal_year"], "left")

    def d(x):
        return F.col(x) - F.col(f"p_{x}")

    signals = [
        flag(F.col("roa") > 0),
        flag(F.col("cfo") > 0),
        flag(d("roa") > 0),
        flag(F.col("accrual") > 0),
        flag(d("leverage") <= 0),
        flag(d("liquidity") > 0),
        F.when(F.col("equity_issued").isNull() | (F.col("equity_issued") <= 0), 1).otherwise(0),
        flag(d("margin") > 0),
        flag(d("turnover") > 0),
    ]
    cols = [s.cast("int").alias(f"s{i + 1}") for i, s in enumerate(signals)]
    out = j.select(as_of_c.alias("as_of"), "ticker", *cols)
    total = sum((F.col(f"s{i + 1}") for i in range(9)), F.lit(0))
    return out.withColumn("f_score", total.cast("int"))


def f_score_distribution(scores: DataFrame) -> DataFrame:
    """Share of tickers at each F-score, as a fraction rounded to 3 decimals."""
    counts = scores.groupBy("as_of", "f_score").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("as_of"))
    return counts.select("as_of", "f_score", "n", F.round(F.col("n") / total, 3).alias("share"))
