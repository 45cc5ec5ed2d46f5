"""Bands and categories stored in the gold tables so that all consumers bin values consistently.

The labels are user-facing and are in French, like the rest of the published results.
"""

from tallyhouse.functions.banding import Bands

CLIENT_AGE = Bands(
    {"< 25": "<25", "< 35": "25-34", "< 45": "35-44", "< 55": "45-54", "< 65": "55-64"},
    "65+",
)
DISTRICT_SIZE = Bands(
    {"< 100000": "petite (<100k)", "< 200000": "moyenne (100-200k)"}, "grande (200k+)"
)
UNEMPLOYMENT = Bands(
    {
        "IS NULL": "inconnu",
        "< 3": "chômage faible (<3 %)",
        "< 5": "chômage moyen (3-5 %)",
    },
    "chômage élevé (5 %+)",
)
LOAN_AMOUNT = Bands(
    {"< 50000": "<50k", "< 100000": "50-100k", "< 200000": "100-200k"}, "200k+"
)

DAYPART = Bands(
    {
        "< 6": "1-nuit (0-5h)",
        "< 12": "2-matin (6-11h)",
        "< 18": "3-après-midi (12-17h)",
    },
    "4-soir (18-23h)",
)
PAYMENT_AMOUNT = Bands(
    {
        "= 0": "0",
        "< 1": "<1",
        "< 10": "1-10",
        "< 50": "10-50",
        "< 100": "50-100",
        "< 500": "100-500",
        "< 1000": "500-1000",
    },
    "1000+",
)

APPLICANT_AGE = Bands(
    {"< 25": "<25", "< 35": "25-34", "< 45": "35-44", "< 55": "45-54"}, "55+"
)
CREDIT_DURATION = Bands(
    {"<= 12": "<=12 mois", "<= 24": "13-24 mois", "<= 36": "25-36 mois"}, "37+ mois"
)
CREDIT_AMOUNT = Bands(
    {"< 1500": "<1500", "< 3000": "1500-2999", "< 6000": "3000-5999"}, "6000+"
)

PROSPECT_AGE = Bands(
    {"< 30": "<30", "< 40": "30-39", "< 50": "40-49", "< 60": "50-59"}, "60+"
)
EURIBOR = Bands({"< 1": "1-euribor <1 %", "< 3": "2-euribor 1-3 %"}, "3-euribor 3 %+")
CONTACT_FREQUENCY = Bands(
    {"= 1": "1 contact", "<= 3": "2-3 contacts", "<= 6": "4-6 contacts"}, "7+ contacts"
)
CALL_LENGTH = Bands(
    {"< 60": "1-<1 min", "< 180": "2-1-3 min", "< 400": "3-3-7 min"}, "4-7 min +"
)

# Transaction channels. The source data encodes the bank's own charges as cash withdrawals.
INTERNAL = "Interne (frais & intérêts)"
COUNTER = "Espèces (guichet)"
CARD = "Carte"
TRANSFER = "Virement"
CHARGES = ("statement_fee", "overdraft_interest")
CASH_OPERATIONS = ("cash_deposit", "cash_withdrawal")

# Purpose label for each transaction category.
TRANSACTION_PURPOSES = {
    "statement_fee": "Frais & pénalités",
    "overdraft_interest": "Frais & pénalités",
    "interest_credited": "Intérêts crédités",
    "household_payment": "Paiements récurrents",
    "insurance": "Paiements récurrents",
    "leasing": "Paiements récurrents",
    "loan_repayment": "Remboursement de prêt",
    "pension": "Pensions",
}
OTHER_PURPOSE = "Autres opérations"

# Weekday names, starting with Sunday.
WEEKDAYS = ("dimanche", "lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi")
