"""Label rules of the point-of-sale reports, as ordered lists.

Each list is applied first-match-wins by a ``when`` chain (see
``storelens.functions.labels``), so the lists below are data, not code.  The
values must equal the labels the report writers print, including their
misspellings.
"""

from __future__ import annotations

# Tender categories of the accounting report, first case-insensitive LIKE
# match wins; '%' is any text.
TENDER_CATEGORIES: list[tuple[str, list[str]]] = [
    ("gift_card_redeem", ["%gc%redeem%", "%gift%card%redeem%"]),
    ("uber_eats", ["%uber%eats%"]),
    ("door_dash", ["%door%dash%"]),
    ("grubhub", ["%grub%hub%"]),
    ("visa", ["%visa%"]),
    ("amex", ["%american express%", "%amex%"]),
    ("discover", ["%discover%"]),
    ("mastercard", ["%mastercard%", "%master card%"]),
]

# Report columns of the accounting report, in printed order.
REPORT_TENDER_COLUMNS = ["mastercard", "visa", "discover", "amex", "gift_card_redeem",
                         "uber_eats", "door_dash", "grubhub"]

# Tender sheet labels: lower-case "contains" rules, first match wins; an
# unmatched label is kept as written.
TENDER_SHEET_LABELS: list[tuple[str, str]] = [
    ("credit card - amex", "Amex"),
    ("credit card - discover", "Discover"),
    ("credit card - mastercard", "Mastercard"),
    ("credit card - visa", "Visa"),
    ("visa - kiosk", "Visa-Kiosk"),
    ("gift card redeem", "GC Redeem"),
    ("clover go", "Clover Go"),
    ("delivery: doordash", "Doordash"),
    ("delivery: uber eats", "Uber Eats"),
    ("grub hub", "Grub Hub"),
]

# Tender dashboard renames: exact match on the lower-cased label.  The
# misspellings are those of the ledger export.
TENDER_DASHBOARD_RENAMES: list[tuple[str, str]] = [
    ("4000059 crdit card - discover", "Discover"),
    ("4000061 credit card - visa", "Visa"),
    ("4000060 credit card - mastercard", "Mastercard"),
    ("4000058 credir card - amex", "Amex"),
    ("4000065 gift card redeem", "GC Redeem"),
    ("4000098", "Grubhub"),
    ("4000106", "Uber Eats"),
    ("4000107", "Doordash"),
    ("4000097", "GC Redeem Offline"),
]

# Summed accounting report: trimmed, lower-cased label -> report column.
TENDER_SUMMED_ALIASES: list[tuple[str, str]] = [
    ("visa", "visa"),
    ("visa-kiosk", "visa"),
    ("visa - kiosk", "visa"),
    ("mastercard", "mastercard"),
    ("mastercard - kiosk", "mastercard"),
    ("discover", "discover"),
    ("amex", "amex"),
    ("gc redeem", "gift_card_redeem"),
    ("gift card redeem", "gift_card_redeem"),
    ("gift card redeem offline", "gift_card_redeem"),
    ("uber eats", "uber_eats"),
    ("doordash", "door_dash"),
    ("door dash", "door_dash"),
    ("grub hub", "grubhub"),
    ("grubhub", "grubhub"),
]

# Report types of landed workbooks, by case-sensitive substring of the file
# name, first match wins.  Values are (type, target table).
REPORT_TYPES: list[tuple[str, str]] = [
    ("Labor Hours", "labor_lines"),
    ("Sales by Daypart", "daypart_sales"),
    ("Sales by Subcategory", "subcategory_sales"),
    ("Tender Type", "tender_lines"),
    ("Sales Mix Detail", "sales_day"),
    ("Menu Mix Metrics", "order_type_sales"),
]
MATRIX_EXPORT = "Matrix Export"
MATRIX_EXPORT_PREFIX = "Matrix export"

# Summary sheet: lower-case label prefix -> sales_summary column.  The first
# word of the gross sales label is the brand name, which is configuration.
def summary_prefixes(brand: str = "brand") -> list[tuple[str, str]]:
    return [
        ("net sales", "net_sales"),
        (f"{brand.lower()} gross sales", "gross_sales"),
        ("dd adjusted reportable sales", "dd_adjusted_no_markup"),
        ("sales tax", "pa_sales_tax"),
        ("discounts", "dd_discount"),
        ("guest count", "guest_count"),
        ("avg check", "avg_check"),
        ("gift card sales", "gift_card_sales"),
        ("void amount", "void_amount"),
        ("refunds", "refund"),
        ("void transactions", "void_qty"),
        ("cash in", "cash_in"),
        ("paid in", "paid_in"),
        ("paid out", "paid_out"),
    ]


# Matrix export: exact row label -> sales_summary column.  "Cash In" and
# "Cash Due" fill the same column; the lower row wins.
def matrix_sales_labels(brand: str = "Brand") -> list[tuple[str, str]]:
    return [
        ("Net Sales", "net_sales"),
        (f"{brand} Gross Sales", "gross_sales"),
        ("DD Adjusted Reportable Sales", "dd_adjusted_no_markup"),
        ("Sales Tax", "pa_sales_tax"),
        ("Discounts", "dd_discount"),
        ("Guest Count", "guest_count"),
        ("Avg Sales/ Guest Count", "avg_check"),
        ("Gift Card Sales", "gift_card_sales"),
        ("Void Amount", "void_amount"),
        ("Refunds", "refund"),
        ("Void Transactions", "void_qty"),
        ("Cash In", "cash_in"),
        ("Cash Due", "cash_in"),
        ("Paid In", "paid_in"),
        ("Paid Out", "paid_out"),
    ]


# Matrix export tender rows are "Non Cash Media <n>, <ledger code>,<text>";
# the ledger code decides the tender label.
MATRIX_TENDER_CODES: list[tuple[str, str]] = [
    ("4000061", "Visa"),
    ("4000059", "Discover"),
    ("4000060", "Mastercard"),
    ("4000058", "Amex"),
    ("4000065", "Gift Card Redeem"),
    ("4000094", "Gift Card Redeem"),
    ("4000107", "Doordash"),
    ("4000106", "Uber Eats"),
    ("4000098", "Grub Hub"),
    ("4000110", "Clover Go"),
]

# A tender row whose ledger code is unknown is read by the words of its label.
MATRIX_TENDER_PREFIX = "Non Cash Media"
MATRIX_TENDER_WORDS: list[tuple[str, str]] = [
    ("visa", "Visa"),
    ("discover", "Discover"),
    ("mastercard", "Mastercard"),
    ("master card", "Mastercard"),
    ("american express", "Amex"),
    ("amex", "Amex"),
    ("gift card", "Gift Card Redeem"),
    ("doordash", "Doordash"),
    ("door dash", "Doordash"),
    ("uber eats", "Uber Eats"),
    ("grubhub", "Grub Hub"),
    ("grub hub", "Grub Hub"),
    ("clover go", "Clover Go"),
]

# Column headers of one store block, in order, and the words that may stand
# for their short forms.
BLOCK_HEADERS: dict[str, list[str]] = {
    "labor_lines": ["Reg Hours", "OT Hours", "Total Hours", "Reg Pay", "OT Pay", "Total Pay", "% Labor"],
    "daypart_sales": ["Sales", "% Sales", "Guest Count", "Avg Check"],
    "subcategory_sales": ["Qty Sold", "Sales", "% Sales"],
    "order_type_sales": ["Net Sales", "% Sales", "Guests", "% Guests", "Avg Check"],
}
HEADER_WORDS = [("regular", "reg"), ("overtime", "ot"), ("quantity", "qty"), ("average", "avg"), ("percent", "%")]

# Blocked sheets: the label-column header pattern (case-insensitive regex)
# and the measures of one store block, in column order.
BLOCK_LAYOUTS: dict[str, dict] = {
    "daypart_sales": {
        "header": r"^daypart$",
        "label": "daypart",
        "measures": [("net_sales", "money"), ("percent_sales", "share"),
                     ("check_count", "count"), ("avg_check", "share")],
    },
    "labor_lines": {
        "header": r"labor\s*position\s*name",
        "label": "labor_position",
        "measures": [("reg_hours", "money"), ("ot_hours", "money"), ("total_hours", "money"),
                     ("reg_pay", "money"), ("ot_pay", "money"), ("total_pay", "money"),
                     ("percent_labor", "share")],
    },
    "order_type_sales": {
        "header": r"revenue\s*center",
        "label": "order_type",
        "measures": [("net_sales", "money"), ("percent_sales", "share"), ("guests", "count"),
                     ("percent_guest", "share"), ("avg_check", "share")],
    },
    "subcategory_sales": {
        "header": r"subcategory.*name",
        "label": "subcategory",
        "measures": [("qty_sold", "count"), ("net_sales", "money"), ("percent_sales", "share")],
    },
}

# Drive-thru timer sheet: header text -> column of the flat timer rows.
DRIVE_THRU_HEADERS: list[tuple[str, str]] = [
    ("Total Cars", "total_cars"),
    ("Menu Board", "menu_board"),
    ("Greet", "greet"),
    ("Menu 1", "menu_1"),
    ("Greet 1", "greet_1"),
    ("Menu 2", "menu_2"),
    ("Greet 2", "greet_2"),
    ("Service", "service"),
    ("Lane Queue", "lane_queue"),
    ("Lane Total", "lane_total"),
]
