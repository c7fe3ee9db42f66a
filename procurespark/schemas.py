"""Declared schemas of the five procure-to-pay tables, the change feed and the master table.

Raw tables are read with these schemas rather than inferred ones, so a file
whose columns drift fails loudly instead of silently changing types. Dates
arrive as text and are parsed by the cleaning step.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, D, L, DT, TS = T.StringType(), T.DoubleType(), T.LongType(), T.DateType(), T.TimestampNTZType()
I, B = T.IntegerType(), T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class TableSpec:
    """How one raw table is read and cleaned."""

    name: str
    raw: T.StructType
    ids: tuple[str, ...]
    dates: tuple[str, ...]
    fill_zero: tuple[str, ...]
    fill_unknown: tuple[str, ...]
    keep: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.raw.fields]


VENDOR_MASTER = TableSpec(
    name="vendor_master",
    raw=struct(
        ("VendorID", S), ("VendorName", S), ("Country", S), ("Category", S), ("PaymentTerms", S),
        ("Rating", D), ("IsActive", S), ("ContactEmail", S), ("CreditLimit", L), ("OnboardingDate", S),
    ),
    ids=("VendorID",),
    dates=("OnboardingDate",),
    fill_zero=("Rating", "CreditLimit"),
    fill_unknown=("VendorName", "Country", "Category", "PaymentTerms", "IsActive", "ContactEmail"),
)

PURCHASE_ORDERS = TableSpec(
    name="purchase_orders",
    raw=struct(
        ("POID", S), ("VendorID", S), ("Material", S), ("Department", S), ("Quantity", L),
        ("UnitPrice", D), ("TotalAmount", D), ("Currency", S), ("PODate", S), ("ExpectedDelivery", S),
        ("POStatus", S), ("PlantCode", S), ("PurchasingGroup", S), ("LoadedAt", TS),
    ),
    ids=("POID", "VendorID"),
    dates=("PODate", "ExpectedDelivery"),
    fill_zero=("Quantity", "UnitPrice", "TotalAmount"),
    fill_unknown=("Material", "Department", "Currency", "PlantCode"),
    keep=("POStatus", "PurchasingGroup", "LoadedAt"),
)

GOODS_RECEIPTS = TableSpec(
    name="goods_receipts",
    raw=struct(
        ("GRID", S), ("POID", S), ("VendorID", S), ("ReceivedDate", S), ("ExpectedDate", S),
        ("ReceivedQuantity", L), ("OrderedQuantity", L), ("GRStatus", S), ("StorageLocation", S),
        ("InspectionResult", S), ("LoadedAt", TS),
    ),
    ids=("GRID", "POID", "VendorID"),
    dates=("ReceivedDate", "ExpectedDate"),
    fill_zero=("ReceivedQuantity", "OrderedQuantity"),
    fill_unknown=("GRStatus", "StorageLocation", "InspectionResult"),
)

INVOICES = TableSpec(
    name="invoices",
    raw=struct(
        ("InvoiceID", S), ("POID", S), ("GRID", S), ("VendorID", S), ("InvoiceDate", S),
        ("InvoiceAmount", D), ("TaxAmount", D), ("TotalPayable", D), ("Currency", S),
        ("InvoiceStatus", S), ("DueDate", S), ("PaymentTerms", S), ("DisputeNote", S), ("LoadedAt", TS),
    ),
    ids=("InvoiceID", "POID", "GRID", "VendorID"),
    dates=("InvoiceDate", "DueDate"),
    fill_zero=("InvoiceAmount", "TaxAmount", "TotalPayable"),
    fill_unknown=("Currency", "InvoiceStatus", "PaymentTerms"),
)

PAYMENTS = TableSpec(
    name="payments",
    raw=struct(
        ("PaymentID", S), ("InvoiceID", S), ("VendorID", S), ("PaymentDate", S), ("DueDate", S),
        ("AmountPaid", D), ("DiscountTaken", D), ("PaymentMethod", S), ("BankAccount", S),
        ("PaymentStatus", S), ("CostCenter", S), ("LoadedAt", TS),
    ),
    ids=("PaymentID", "InvoiceID", "VendorID"),
    dates=("PaymentDate", "DueDate"),
    fill_zero=("AmountPaid", "DiscountTaken"),
    fill_unknown=("PaymentMethod", "BankAccount", "PaymentStatus", "CostCenter"),
)

PO_CHANGES_RAW = struct(
    ("ChangeSeq", L), ("POID", S), ("Op", S), ("POStatus", S), ("Quantity", L), ("UnitPrice", D),
    ("ExpectedDelivery", S), ("ChangedBy", S), ("ChangedAt", TS),
)

# Earlier whole extracts of the vendor master, one after the other.
VENDOR_LOADS = TableSpec(
    name="vendor_loads",
    raw=struct(("LoadSeq", L), *((f.name, f.dataType) for f in VENDOR_MASTER.raw.fields), ("LoadedAt", TS)),
    ids=VENDOR_MASTER.ids,
    dates=VENDOR_MASTER.dates,
    fill_zero=VENDOR_MASTER.fill_zero,
    fill_unknown=VENDOR_MASTER.fill_unknown,
    keep=("LoadSeq", "LoadedAt"),
)

TABLES: dict[str, TableSpec] = {
    t.name: t for t in (VENDOR_MASTER, PURCHASE_ORDERS, GOODS_RECEIPTS, INVOICES, PAYMENTS)
}

# Columns of the master table, in order, with their types.
MASTER = struct(
    ("POID", S), ("VendorID", S), ("Material", S), ("Department", S), ("Quantity", L),
    ("UnitPrice", D), ("TotalAmount", D), ("Currency", S), ("PODate", DT), ("ExpectedDelivery", DT),
    ("POStatus", S), ("PlantCode", S), ("PurchasingGroup", S),
    ("VendorName", S), ("Country", S), ("Category", S), ("PaymentTerms", S), ("Rating", D),
    ("IsActive", S), ("CreditLimit", L), ("OnboardingDate", DT),
    ("GRID", S), ("ReceivedDate", DT), ("ReceivedQuantity", L), ("OrderedQuantity", L),
    ("InspectionResult", S), ("GRStatus", S),
    ("InvoiceID", S), ("InvoiceDate", DT), ("InvoiceAmount", D), ("TaxAmount", D), ("TotalPayable", D),
    ("InvoiceStatus", S), ("DueDate", DT),
    ("PaymentID", S), ("PaymentDate", DT), ("AmountPaid", D), ("DiscountTaken", D),
    ("PaymentMethod", S), ("PaymentStatus", S),
    ("DeliveryDelayDays", I), ("PaymentDelayDays", I), ("ProcurementCycleTime", I),
    ("QuantityFulfillmentRate", D), ("IsLateDelivery", I), ("IsLatePayment", I),
    ("POYear", I), ("POMonth", I), ("POMonthName", S), ("SpendBand", S),
)
MASTER_COLUMNS = [f.name for f in MASTER.fields]

# Columns each source contributes to the master.
VENDOR_COLUMNS = ["VendorName", "Country", "Category", "PaymentTerms", "Rating", "IsActive",
                  "CreditLimit", "OnboardingDate"]
RECEIPT_COLUMNS = ["GRID", "ReceivedDate", "ReceivedQuantity", "OrderedQuantity", "InspectionResult",
                   "GRStatus"]
INVOICE_COLUMNS = ["InvoiceID", "InvoiceDate", "InvoiceAmount", "TaxAmount", "TotalPayable",
                   "InvoiceStatus", "DueDate"]
PAYMENT_COLUMNS = ["PaymentID", "PaymentDate", "AmountPaid", "DiscountTaken", "PaymentMethod",
                   "PaymentStatus"]
