"""A plain-Python statement of request decoding, validation and featurisation,
row by row, used to check the Spark jobs on whole request tables."""

from __future__ import annotations

import json
import re

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TEXT = ("Month", "Occupation", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour")
NUMS = ("Age", "Num_Bank_Accounts", "Num_Credit_Card", "Credit_Utilization_Ratio", "Annual_Income",
        "Monthly_Inhand_Salary", "Outstanding_Debt", "Total_EMI_per_month", "Amount_invested_monthly",
        "Interest_Rate", "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment",
        "Num_Credit_Inquiries", "Credit_History_Age_Months", "Monthly_Balance", "Changed_Credit_Limit")
MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December")
LOANS = ("Auto Loan", "Credit-Builder Loan", "Debt Consolidation Loan", "Home Equity Loan",
         "Mortgage Loan", "Not Specified", "Payday Loan", "Personal Loan", "Student Loan")
OCCS = ("Architect", "Developer", "Doctor", "Engineer", "Entrepreneur", "Journalist", "Lawyer",
        "Manager", "Mechanic", "Media_Manager", "Musician", "Scientist", "Teacher", "Unknown", "Writer")


def _strip(s):
    return re.sub(r"^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$", "", s)


def decode(content_type, body):
    """(error, fields, present_keys)."""
    if content_type != "application/json":
        return "unsupported content type", {}, set()
    try:
        obj = json.loads(body) if body is not None else None
    except (ValueError, TypeError):
        obj = None
    if not isinstance(obj, dict):
        return "malformed body", {}, set()
    out = {}
    for k in TEXT:
        v = obj.get(k)
        out[k] = v if isinstance(v, str) else None
    v = obj.get("Type_of_Loan")
    out["Type_of_Loan"] = v if isinstance(v, list) and all(isinstance(x, str) for x in v) else None
    for k in NUMS:
        v = obj.get(k)
        if isinstance(v, bool):
            out[k] = None
        elif isinstance(v, (int, float)):
            out[k] = float(v)
        elif isinstance(v, str) and NUMBER.match(_strip(v)):
            out[k] = float(_strip(v))
        else:
            out[k] = None
    return None, out, set(obj)


def violations(f):
    bad = []
    if f["Month"] not in MONTHS:
        bad.append("Month")
    if f["Occupation"] not in OCCS:
        bad.append("Occupation")
    if f["Credit_Mix"] not in ("Good", "Standard", "Bad"):
        bad.append("Credit_Mix")
    if f["Payment_of_Min_Amount"] not in ("No", "Yes", "Not Mentioned"):
        bad.append("Payment_of_Min_Amount")
    pb = f["Payment_Behaviour"]
    if not (pb == "Unknown" or (pb is not None and re.fullmatch(
            r"(High|Low)_spent_(Small|Medium|Large)_value_payments", pb))):
        bad.append("Payment_Behaviour")
    if f["Type_of_Loan"] is not None and not all(t in LOANS for t in f["Type_of_Loan"]):
        bad.append("Type_of_Loan")
    ranges = {"Age": (18, 100), "Num_Bank_Accounts": (0, 10), "Num_Credit_Card": (0, 12),
              "Credit_Utilization_Ratio": (0, 100)}
    for k in NUMS:
        v = f[k]
        if k in ranges:
            ok = v is not None and ranges[k][0] <= v <= ranges[k][1]
        elif k in ("Monthly_Balance", "Changed_Credit_Limit"):
            ok = v is not None
        else:
            ok = v is not None and v >= 0
        if not ok:
            bad.append(k)
    return sorted(bad)


def _leftmost(text, words):
    best = None
    for w in words:
        i = text.find(w)
        if i >= 0 and (best is None or i < best[0]):
            best = (i, w)
    return best[1] if best else None


def features(f, keys):
    out = {}
    for k in NUMS:
        out[k] = 0.0 if k not in keys else f[k]
    out["Month"] = float(MONTHS.index(f["Month"])) if f["Month"] in MONTHS else 1.0
    out["Credit_Mix"] = {"Bad": 0.0, "Standard": 2.0, "Good": 3.0}.get(f["Credit_Mix"], 1.0)
    pma = _strip(f["Payment_of_Min_Amount"]) if f["Payment_of_Min_Amount"] is not None else None
    out["Payment_of_Min_Amount"] = {"Yes": 1.0, "No": 0.0}.get(pma, 0.5)
    pb = f["Payment_Behaviour"] or ""
    out["Spending_Level"] = {"Low_spent": 0.0, "High_spent": 2.0}.get(_leftmost(pb, ("High_spent", "Low_spent")), 1.0)
    out["Payment_Size"] = {"Small": 0.0, "Medium": 2.0, "Large": 3.0}.get(
        _leftmost(pb, ("Small", "Medium", "Large")), 1.0)
    loans = f["Type_of_Loan"] or []
    out["Loan_Count"] = float(len(loans))
    norm = {t.replace(" ", "_").replace("-", "_") for t in loans}
    for t in LOANS:
        x = t.replace(" ", "_").replace("-", "_")
        out["Loan_" + x] = int(x in norm)
    for o in OCCS:
        out["Occ_" + o] = int(f["Occupation"] == o)
    return out


def form_features(f, keys):
    """The original input form's codes, which differ from training's."""
    out = features(f, keys)
    out["Credit_Mix"] = {"Bad": 0.0, "Good": 2.0}.get(f["Credit_Mix"], 1.0)
    out["Payment_of_Min_Amount"] = {"No": 0.0, "Yes": 1.0}.get(f["Payment_of_Min_Amount"], 2.0)
    pb = f["Payment_Behaviour"] or ""
    out["Spending_Level"] = 1.0 if "High_spent" in pb else 0.0 if "Low_spent" in pb else -1.0
    out["Payment_Size"] = 2.0 if "Large" in pb else 1.0 if "Medium" in pb else 0.0 if "Small" in pb else -1.0
    loans = f["Type_of_Loan"] or []
    for t in LOANS:
        x = t.replace(" ", "_").replace("-", "_")
        out["Loan_" + x] = int(x.replace("_", " ") in loans)
    occ = "Unknown" if "Occupation" not in keys else f["Occupation"]
    for o in OCCS:
        out["Occ_" + o] = int(occ == o)
    return out
