"""Option-code tables of the case system and the expression that decodes them.

Large codes are 973570000 + n.  Each table maps a code to the label the
reports print; an unknown or null code gets a literal default label (the
text 'None', or 'NULL' for claim types), never an SQL null.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from opsfabric.functions.columns import as_column

# Record state of incidents and audits.
STATE = {0: "Active", 1: "Resolved", 2: "Cancelled"}

# Region of a team, as the productivity report labels it.
TEAM_REGION = {973570001: "Kenya", 973570002: "Tanzania", 973570003: "Uganda"}

# Region of an incident, as the claims detail report labels it.  The two
# region tables disagree on 973570002 and 973570003; both are kept as given.
INCIDENT_REGION = {973570001: "Kenya", 973570002: "Uganda", 973570003: "Tanzania"}

# Voucher status of an incident.
VOUCHER_STATUS = {973570000: "paid"}

# Channel a case came in through.
CASE_ORIGIN = {1: "Phone", 2: "Email", 973570000: "Whatsapp", 973570001: "Walk-In"}

# How the case was created.
CASE_CREATION_TYPE = {973570000: "Manual"}

# Case type of an incident; 5 and 6 are the claim types.
CASE_TYPE = {1: "Complaint", 2: "Service", 4: "Others", 5: "Life Claim", 6: "Pension Claim"}

# Claim type of an incident.
CLAIM_TYPE = {
    973570000: "Maturity Claim",
    973570001: "Death Claim",
    973570003: "Indemnity Claim",
    973570005: "Last Expense Claim",
    973570006: "Loan Claim",
    973570007: "Surrender Claim",
    973570008: "Installment Claim",
    973570009: "Refund Claim",
}

CLAIM_CASE_TYPES = (5, 6)
CLAIM_CASE_LABELS = ("Life Claim", "Pension Claim")


def decode(code: Column | str, labels: dict[int, str], default: str = "None") -> Column:
    """CASE WHEN code = k THEN label ... ELSE default END, as one JVM expression."""
    code = as_column(code)
    expr = None
    for key, label in labels.items():
        expr = (F.when(code == F.lit(key), F.lit(label)) if expr is None
                else expr.when(code == F.lit(key), F.lit(label)))
    return expr.otherwise(F.lit(default))


def decode_sql(code: str, labels: dict[int, str], default: str = "None") -> str:
    """``decode`` of the SQL expression ``code``, as SQL text for views."""
    return f"CASE {code} {' '.join(f"WHEN {k} THEN '{v}'" for k, v in labels.items())} ELSE '{default}' END"
