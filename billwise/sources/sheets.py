"""From scanned sheet cells to the four role tables.

Input is one row per spreadsheet row: ``(upload_id, _book, sheet, sheet_index,
_row, cells)`` with ``_row`` 0 holding the header.  Workbooks differ in sheet
names, header spelling and which columns exist, so:

* sheets get their roles by loose name rules (:func:`resolve_sheets`);
* canonical columns are found through alias lists (:data:`ALIASES`);
* each landed row records which columns its workbook has (``HAS_*``), because
  a missing column changes the formulas while a blank cell does not.

What is known per sheet (its role and header names) is stored first, one row per
sheet.  Spark then knows its size and broadcasts it to the data rows if it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise.functions import AMOUNT, WHITESPACE, clean, loose_amount
from billwise.session import stored

POS, INVOICES, INVOICE_ITEMS, PO_ITEMS = "POs", "Invoices", "InvoiceItems", "POItems"
ROLES = (POS, INVOICES, INVOICE_ITEMS, PO_ITEMS)

# Header names accepted for each canonical column, in priority order, per role.
ALIASES: dict[str, dict[str, list[str]]] = {
    PO_ITEMS: {
        "PO_NUMBER": ["PO_NUMBER", "PO No", "PONUMBER", "PO"],
        "LINE": ["LINE", "LINE_NO", "ITEM", "ITEM_NO", "PO_LINE"],
        "QTY": ["QTY", "ORDER_QTY", "QUANTITY"],
        "UNIT_PRICE": ["UNIT_PRICE", "PRICE", "UNITPRICE"],
        "LINE_TOTAL": ["LINE_TOTAL", "TOTAL", "AMOUNT", "LINEAMOUNT"],
        "MATERIAL": ["MATERIAL", "SKU", "ITEM_CODE"],
        "DESCRIPTION": ["DESCRIPTION", "DESC"],
    },
    INVOICE_ITEMS: {
        "LINE": ["LINE", "LINE_NO", "ITEM", "ITEM_NO", "PO_LINE"],
        "QTY": ["QTY", "QUANTITY"],
        "LINE_TOTAL": ["LINE_TOTAL", "TOTAL", "AMOUNT"],
        "UNIT_PRICE": ["UNIT_PRICE", "PRICE"],
    },
}


def _names(cells: Column) -> Column:
    """clean() of every header cell."""
    return F.transform(cells, lambda c: clean(c))


def normalize_headers(sheet_rows: DataFrame) -> DataFrame:
    """Header cells of every sheet as usable column names.

    A blank header cell becomes ``Unnamed: i``; a repeat of an earlier raw name
    gets ``.1``, ``.2``, ... by occurrence; NAME is the result stripped of
    surrounding whitespace, case kept.
    """
    cells = (sheet_rows.where(F.col("_row") == 0)
             .select("upload_id", "sheet_index", F.posexplode("cells").alias("POSITION", "RAW")))
    w = Window.partitionBy("upload_id", "sheet_index", "RAW").orderBy("POSITION")
    k = F.row_number().over(w) - 1
    text = (F.when(F.col("RAW").isNull(), F.concat(F.lit("Unnamed: "), F.col("POSITION").cast("string")))
            .when(k > 0, F.concat(F.col("RAW"), F.lit("."), k.cast("string")))
            .otherwise(F.col("RAW")))
    return cells.select("upload_id", "sheet_index", F.col("POSITION").cast("int").alias("POSITION"), "RAW",
                        F.btrim(text, F.lit(WHITESPACE)).alias("NAME"))


def sheet_list(sheet_rows: DataFrame) -> DataFrame:
    """One row per sheet: (upload_id, _book, sheet, sheet_index, header names, data row count).

    Cells are read of header rows only; the other rows are merely counted.
    """
    sheet = ["upload_id", "_book", "sheet", "sheet_index"]
    sizes = sheet_rows.groupBy(*sheet).agg(F.count(F.when(F.col("_row") >= 1, 1)).alias("data_rows"))
    headers = (sheet_rows.where(F.col("_row") == 0)
               .groupBy(F.col("upload_id").alias("_upload"), F.col("sheet_index").alias("_index"))
               .agg(F.max(_names(F.col("cells"))).alias("names")))
    return (sizes.join(headers, (F.col("upload_id") == F.col("_upload")) & (F.col("sheet_index") == F.col("_index")), "left")
            .select(*sheet, "names", "data_rows"))


def _fuzzy(target: str) -> Column:
    squeezed = F.lower(F.replace(F.col("sheet"), F.lit(" "), F.lit("")))
    return squeezed.contains(target.lower())


def _candidates(fuzzy: bool = True) -> Column:
    """Every (role, rank) a sheet could serve, lower rank preferred.

    Without ``fuzzy`` (the light lookup's rule) names must match exactly;
    the positional fallbacks still apply.
    """
    def opt(role: str, rank: int, cond: Column) -> Column:
        return F.when(cond, F.struct(F.lit(role).alias("ROLE"), F.lit(rank).alias("rank")))

    def exact(target: str) -> Column:
        return F.col("sheet") == F.lit(target)

    def loose(target: str) -> Column:
        return _fuzzy(target) if fuzzy else F.lit(False)

    pos_in_book = F.col("_position")
    return F.array(
        opt(POS, 0, exact("POs")), opt(POS, 1, loose("POs")), opt(POS, 2, pos_in_book == 0),
        opt(INVOICES, 0, exact("Invoices")), opt(INVOICES, 1, loose("Invoices")),
        opt(INVOICES, 2, pos_in_book == 1), opt(INVOICES, 3, pos_in_book == 0),
        opt(INVOICE_ITEMS, 0, exact("InvoiceItems")), opt(INVOICE_ITEMS, 1, loose("InvoiceItems")),
        opt(PO_ITEMS, 0, exact("POItems")), opt(PO_ITEMS, 1, loose("POItems")),
        opt(PO_ITEMS, 2, exact("PO_Items")), opt(PO_ITEMS, 3, loose("PO_Items")),
        opt(PO_ITEMS, 4, exact("POLines")), opt(PO_ITEMS, 5, loose("POLines")),
    )


def role_sheets(sheet_rows: DataFrame, fuzzy: bool = True) -> DataFrame:
    """(upload_id, _book, ROLE, sheet, sheet_index, names, data_rows) for every role that has a sheet."""
    sheets = sheet_list(sheet_rows)
    sheets = sheets.withColumn(
        "_position", F.row_number().over(Window.partitionBy("upload_id").orderBy("sheet_index")) - 1)
    options = (sheets.select("*", F.explode(F.filter(_candidates(fuzzy), lambda o: o.isNotNull())).alias("_o"))
               .select("upload_id", "_book", F.col("_o.ROLE").alias("ROLE"), F.col("_o.rank").alias("_rank"),
                       "sheet", "sheet_index", "names", "data_rows"))
    best = (options.groupBy("upload_id", "_book", "ROLE")
            .agg(F.min_by(F.struct("sheet", "sheet_index", "names", "data_rows"),
                          F.struct("_rank", "sheet_index")).alias("_s")))
    return best.select("upload_id", "_book", "ROLE", "_s.sheet", "_s.sheet_index", "_s.names", "_s.data_rows")


def resolve_sheets(sheet_rows: DataFrame, fuzzy: bool = True) -> DataFrame:
    """One row per upload and role (all four), SHEET the chosen sheet name or NULL.

    ``fuzzy=False`` skips the loose name match, as the light lookup does.
    """
    uploads = sheet_rows.select("upload_id").distinct()
    grid = uploads.select("upload_id", F.explode(F.array(*[F.lit(r) for r in ROLES])).alias("ROLE"))
    chosen = role_sheets(sheet_rows, fuzzy).select("upload_id", "ROLE", F.col("sheet").alias("SHEET"))
    return grid.join(chosen, ["upload_id", "ROLE"], "left")


def _first_present(names: Column, aliases: list[str]) -> Column:
    """The first alias present among the header names, else NULL."""
    found = [F.when(F.array_contains(names, a), F.lit(a)) for a in aliases]
    return F.coalesce(*found) if len(found) > 1 else found[0]


def resolve_columns(sheet_rows: DataFrame) -> DataFrame:
    """Which header supplies each canonical column, per upload and item role with a sheet."""
    headers = (normalize_headers(sheet_rows).groupBy("upload_id", "sheet_index")
               .agg(F.collect_list("NAME").alias("_declared")))
    roles = role_sheets(sheet_rows).where(F.col("ROLE").isin(list(ALIASES)))
    joined = roles.join(headers, ["upload_id", "sheet_index"], "left")
    names = F.coalesce(F.col("_declared"), F.array().cast("array<string>"))
    rows = []
    for role, canon in ALIASES.items():
        for canonical, aliases in canon.items():
            rows.append(F.when(F.col("ROLE") == role,
                               F.struct(F.lit(canonical).alias("CANONICAL"),
                                        _first_present(names, aliases).alias("SOURCE"))))
    out = joined.select("upload_id", "ROLE", F.explode(F.filter(F.array(*rows), lambda r: r.isNotNull())).alias("_r"))
    return out.select("upload_id", "ROLE", "_r.CANONICAL", "_r.SOURCE")


def _cell(names: Column, name_expr: Column) -> Column:
    """clean() of the data cell under the first header equal to ``name_expr`` (NULL if absent or short)."""
    idx = F.array_position(names, name_expr)
    return F.when(idx > 0, clean(F.try_element_at(F.col("cells"), idx.cast("int"))))


def _data_rows(sheet_rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Data rows (``_row`` >= 1) of the chosen sheets, with the sheet's header names attached."""
    rows = sheet_rows.where(F.col("_row") >= 1).select("upload_id", "sheet_index", "_row", "cells")
    return rows.join(sheets, ["upload_id", "sheet_index"])


def sheet_roles(sheet_rows: DataFrame) -> DataFrame:
    """:func:`role_sheets`, computed once and stored for reuse by several landings.

    It holds one row per sheet, so writing it is cheap, and every landing
    that reuses it skips a pass over the sheet rows.
    """
    return stored(role_sheets(sheet_rows))


def _roles(sheet_rows: DataFrame, roles: DataFrame | None) -> DataFrame:
    return roles if roles is not None else sheet_roles(sheet_rows)


def landed_pos(sheet_rows: DataFrame, roles: DataFrame | None = None) -> DataFrame:
    """PO header rows of every upload under canonical names; sheets without PO_NUMBER give none."""
    sheets = (_roles(sheet_rows, roles).where((F.col("ROLE") == POS)
                                             & F.array_contains("names", "PO_NUMBER"))
              .select("upload_id", "_book", "sheet_index", "names"))
    rows = _data_rows(sheet_rows, sheets)
    return rows.select("upload_id", "_book", "_row",
                       _cell(F.col("names"), F.lit("PO_NUMBER")).alias("PO_NUMBER"),
                       _cell(F.col("names"), F.lit("PO_AMOUNT")).alias("PO_AMOUNT"),
                       F.array_contains("names", "PO_AMOUNT").alias("HAS_AMOUNT"))


INVOICE_COLUMNS = ["INVOICE_NUMBER", "PO_NUMBER", "INVOICE_DATE", "INVOICE_AMOUNT", "CURRENCY", "STATUS"]


def own_cells() -> Column:
    """All cells of a data row, one per column of its sheet; for ``more`` of the landings."""
    return F.transform("names", lambda _, i: clean(F.try_element_at(F.col("cells"), i + 1)))


def sheet_columns(sheet_rows: DataFrame, roles: DataFrame) -> DataFrame:
    """(upload_id, ROLE, columns): all column names of the sheet in each role, as :func:`normalize_headers` has them."""
    names = (normalize_headers(sheet_rows).groupBy("upload_id", "sheet_index")
             .agg(F.transform(F.sort_array(F.collect_list(F.struct("POSITION", "NAME"))), lambda n: n["NAME"]).alias("columns")))
    return roles.join(names, ["upload_id", "sheet_index"]).select("upload_id", "ROLE", "columns")


def landed_invoices(sheet_rows: DataFrame, roles: DataFrame | None = None, **more: Column) -> DataFrame:
    """Invoice header rows under their exact canonical names; sheets without PO_NUMBER give none.

    ``more`` adds columns made from a row's ``cells`` and its sheet's ``names``.
    """
    sheets = (_roles(sheet_rows, roles).where((F.col("ROLE") == INVOICES)
                                             & F.array_contains("names", "PO_NUMBER"))
              .select("upload_id", "_book", "sheet_index", "names"))
    rows = _data_rows(sheet_rows, sheets)
    return rows.select("upload_id", "_book", "_row",
                       *[_cell(F.col("names"), F.lit(c)).alias(c) for c in INVOICE_COLUMNS],
                       *[made.alias(name) for name, made in more.items()])


def _aliased(role: str, canonical: str) -> Column:
    """Name of the header that supplies ``canonical``, or NULL."""
    aliases = ALIASES.get(role, {}).get(canonical, [canonical])
    return _first_present(F.col("names"), aliases)


def has_column(role: str, canonical: str) -> Column:
    """Whether a sheet of this role with header ``names`` supplies ``canonical``."""
    return _aliased(role, canonical).isNotNull()


ITEM_COLUMNS = ["INVOICE_NUMBER", "LINE", "MATERIAL", "DESCRIPTION", "QTY", "UNIT", "UNIT_PRICE", "LINE_TOTAL"]
PO_ITEM_COLUMNS = ["PO_NUMBER", "LINE", "MATERIAL", "DESCRIPTION", "QTY", "UNIT_PRICE", "LINE_TOTAL"]


def landed_invoice_items(sheet_rows: DataFrame, roles: DataFrame | None = None, **more: Column) -> DataFrame:
    """Invoice items under canonical names, with HAS_LINE/QTY/TOTAL/PRICE per workbook; ``more`` as for invoices."""
    sheets = (_roles(sheet_rows, roles).where(F.col("ROLE") == INVOICE_ITEMS)
              .select("upload_id", "_book", "sheet_index", "names",
                      *[_aliased(INVOICE_ITEMS, c).alias(f"_src_{c}") for c in ITEM_COLUMNS]))
    rows = _data_rows(sheet_rows, sheets)
    return rows.select("upload_id", "_book", "_row",
                       *[_cell(F.col("names"), F.col(f"_src_{c}")).alias(c) for c in ITEM_COLUMNS],
                       F.col("_src_LINE").isNotNull().alias("HAS_LINE"),
                       F.col("_src_QTY").isNotNull().alias("HAS_QTY"),
                       F.col("_src_LINE_TOTAL").isNotNull().alias("HAS_TOTAL"),
                       F.col("_src_UNIT_PRICE").isNotNull().alias("HAS_PRICE"),
                       *[made.alias(name) for name, made in more.items()])


def landed_po_items(sheet_rows: DataFrame, roles: DataFrame | None = None) -> DataFrame:
    """Ordered PO lines under canonical names, with HAS_QTY/PRICE/TOTAL per workbook.

    Workbooks whose PO-lines sheet has no PO or no line column give no rows.
    """
    sheets = (_roles(sheet_rows, roles).where(F.col("ROLE") == PO_ITEMS)
              .select("upload_id", "_book", "sheet_index", "names",
                      *[_aliased(PO_ITEMS, c).alias(f"_src_{c}") for c in PO_ITEM_COLUMNS])
              .where(F.col("_src_PO_NUMBER").isNotNull() & F.col("_src_LINE").isNotNull()))
    rows = _data_rows(sheet_rows, sheets)
    return rows.select("upload_id", "_book", "_row",
                       *[_cell(F.col("names"), F.col(f"_src_{c}")).alias(c) for c in PO_ITEM_COLUMNS],
                       F.col("_src_QTY").isNotNull().alias("HAS_QTY"),
                       F.col("_src_UNIT_PRICE").isNotNull().alias("HAS_PRICE"),
                       F.col("_src_LINE_TOTAL").isNotNull().alias("HAS_TOTAL"))


def missing_columns_report(sheet_rows: DataFrame, roles: DataFrame | None = None) -> DataFrame:
    """Missing expected columns per upload and role: (upload_id, ROLE, COLUMN, SEVERITY).

    Fatal findings stop reconciliation of the workbook; warnings change
    results (no variance, totals of 0) without stopping it.
    """
    roles = _roles(sheet_rows, roles)
    uploads = sheet_rows.select("upload_id").distinct()
    pos_sheet = roles.where(F.col("ROLE") == POS).select("upload_id", "names", "data_rows")
    with_pos = uploads.join(pos_sheet, "upload_id", "left")

    def finding(role: str, column: str, severity: str, cond: Column) -> Column:
        return F.when(cond, F.struct(F.lit(role).alias("ROLE"), F.lit(column).alias("COLUMN"),
                                     F.lit(severity).alias("SEVERITY")))

    def lacks(name: str) -> Column:
        return ~F.coalesce(F.array_contains("names", name), F.lit(False))

    def lacks_all(names: list[str]) -> Column:
        return ~F.exists("names", lambda n: F.coalesce(n.isin(names), F.lit(False)))

    pos_findings = with_pos.select("upload_id", F.array(
        finding(POS, "*", "fatal", F.col("names").isNull() | (F.coalesce("data_rows", F.lit(0)) == 0)),
        finding(POS, "PO_NUMBER", "fatal", F.col("names").isNotNull() & lacks("PO_NUMBER")),
        finding(POS, "PO_AMOUNT", "warn", F.col("names").isNotNull() & lacks("PO_AMOUNT")),
    ).alias("_f"))
    other = roles.where(F.col("ROLE").isin(INVOICES, PO_ITEMS)).select("upload_id", "ROLE", "names")
    other_findings = other.select("upload_id", F.array(
        finding(INVOICES, "PO_NUMBER", "fatal", (F.col("ROLE") == INVOICES) & lacks("PO_NUMBER")),
        finding(INVOICES, "INVOICE_NUMBER", "warn", (F.col("ROLE") == INVOICES) & lacks("INVOICE_NUMBER")),
        finding(INVOICES, "INVOICE_AMOUNT", "warn", (F.col("ROLE") == INVOICES) & lacks("INVOICE_AMOUNT")),
        finding(PO_ITEMS, "PO_NUMBER", "fatal",
                (F.col("ROLE") == PO_ITEMS) & lacks_all(ALIASES[PO_ITEMS]["PO_NUMBER"])),
        finding(PO_ITEMS, "LINE", "fatal",
                (F.col("ROLE") == PO_ITEMS) & lacks_all(ALIASES[PO_ITEMS]["LINE"])),
    ).alias("_f"))
    allf = pos_findings.unionByName(other_findings)
    return (allf.select("upload_id", F.explode(F.filter("_f", lambda f: f.isNotNull())).alias("_x"))
            .select("upload_id", "_x.ROLE", "_x.COLUMN", "_x.SEVERITY"))


def billed_quantity() -> Column:
    """Quantity that a landed invoice item bills: its quantity column's, 0 in a workbook without one."""
    return F.when(F.col("HAS_QTY"), loose_amount("QTY")).otherwise(F.lit(0).cast(AMOUNT)).cast(AMOUNT)


def billed_amount() -> Column:
    """Amount that a landed invoice item bills: its total, else quantity x price, else 0.

    The rule is chosen per workbook, never per cell: a blank total does not fall back to quantity x price.
    """
    product = F.try_multiply(loose_amount("QTY"), loose_amount("UNIT_PRICE"))
    return (F.when(F.col("HAS_TOTAL"), loose_amount("LINE_TOTAL")).when(F.col("HAS_QTY") & F.col("HAS_PRICE"), product)
            .otherwise(F.lit(0).cast(AMOUNT)).try_cast(AMOUNT))


def ordered_value() -> Column:
    """Ordered value of a landed PO line: its total column, else quantity x price, else NULL (per workbook)."""
    product = F.try_multiply(loose_amount("QTY"), loose_amount("UNIT_PRICE"))
    return (F.when(F.col("HAS_TOTAL"), loose_amount("LINE_TOTAL")).when(F.col("HAS_QTY") & F.col("HAS_PRICE"), product)
            .try_cast(AMOUNT))


def billed_measures(items: DataFrame) -> DataFrame:
    """Billed quantity and amount of every row of :func:`landed_invoice_items`."""
    return items.select("upload_id", "_row", billed_quantity().alias("BQTY"), billed_amount().alias("BAMT"))


def po_line_totals(po_items: DataFrame) -> DataFrame:
    """Ordered value of every row of :func:`landed_po_items`."""
    return po_items.select("upload_id", "_row", ordered_value().alias("PO_LINE_TOTAL"))
