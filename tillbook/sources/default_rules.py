"""Default rule tables, used when the data folder does not provide its own."""

from tillbook.schemas import CATEGORY_RULES, SPELLING_RULES

# Maps each field's known lowercase spellings to their canonical values.
SPELLINGS = {
    "account_type": {
        "savings": "Savings",
        "sav": "Savings",
        "saving": "Savings",
        "current": "Current",
        "cur": "Current",
        "curr": "Current",
        "credit card": "Credit Card",
        "cc": "Credit Card",
        "credit": "Credit Card",
        "creditcard": "Credit Card",
    },
    "category": {
        "groceries": "Groceries",
        "grocery": "Groceries",
        "grocries": "Groceries",
        "groceires": "Groceries",
        "dining": "Dining",
        "diningg": "Dining",
        "fuel & transport": "Fuel & Transport",
        "fuel and transport": "Fuel & Transport",
        "fuel": "Fuel & Transport",
        "transport": "Fuel & Transport",
        "shopping": "Shopping",
        "shooping": "Shopping",
        "utilities": "Utilities",
        "utilitiies": "Utilities",
        "utility": "Utilities",
        "rent": "Rent",
        "entertainment": "Entertainment",
        "entertainmnt": "Entertainment",
        "travel": "Travel",
        "travl": "Travel",
        "healthcare": "Healthcare",
        "healtcare": "Healthcare",
        "investment": "Investment",
        "loan payment": "Loan Payment",
        "loanpay": "Loan Payment",
        "loan": "Loan Payment",
        "salary": "Salary",
        "refund": "Refund",
        "personal transfer": "Personal Transfer",
        "transfer": "Personal Transfer",
        "trnsfer": "Personal Transfer",
        "cash withdrawal": "Cash Withdrawal",
        "withdrawal": "Cash Withdrawal",
        "cash deposit": "Cash Deposit",
        "deposit": "Cash Deposit",
    },
    "city": {
        "mumbai": "Mumbai",
        "delhi": "Delhi",
        "bengaluru": "Bengaluru",
        "bangalore": "Bengaluru",
        "bengluru": "Bengaluru",
        "hyderabad": "Hyderabad",
        "hydrabad": "Hyderabad",
        "chennai": "Chennai",
        "chenai": "Chennai",
        "kolkata": "Kolkata",
        "pune": "Pune",
        "ahmedabad": "Ahmedabad",
        "jaipur": "Jaipur",
        "jaipr": "Jaipur",
        "lucknow": "Lucknow",
        "chandigarh": "Chandigarh",
        "kochi": "Kochi",
        "cochin": "Kochi",
        "bhopal": "Bhopal",
        "patna": "Patna",
        "indore": "Indore",
    },
    "payment_mode": {
        "upi": "UPI",
        "card": "Card",
        "net banking": "Net Banking",
        "netbanking": "Net Banking",
        "internet banking": "Net Banking",
        "cash": "Cash",
        "cheque": "Cheque",
    },
    "status": {"success": "Success", "failed": "Failed", "pending": "Pending"},
}

# Each category with its transaction type and allowed payment modes.
CATEGORIES = [
    ("Groceries", "Debit", ["UPI", "Card", "Cash"]),
    ("Dining", "Debit", ["UPI", "Card", "Cash"]),
    ("Fuel & Transport", "Debit", ["UPI", "Card", "Cash"]),
    ("Shopping", "Debit", ["UPI", "Card", "Net Banking"]),
    ("Utilities", "Debit", ["UPI", "Net Banking", "Card"]),
    ("Rent", "Debit", ["Net Banking", "UPI", "Cheque"]),
    ("Entertainment", "Debit", ["UPI", "Card"]),
    ("Travel", "Debit", ["Card", "Net Banking"]),
    ("Healthcare", "Debit", ["Card", "UPI", "Cash"]),
    ("Investment", "Debit", ["Net Banking", "UPI"]),
    ("Loan Payment", "Debit", ["Net Banking", "Cheque"]),
    ("Salary", "Credit", ["Net Banking"]),
    ("Refund", "Credit", ["UPI", "Net Banking"]),
    ("Personal Transfer", "Transfer", ["UPI", "Net Banking"]),
    ("Cash Withdrawal", "Withdrawal", ["Cash"]),
    ("Cash Deposit", "Deposit", ["Cash"]),
]

DEFAULT_ROWS = {
    SPELLING_RULES.name: [
        (field, spelling, canonical)
        for field, mapping in SPELLINGS.items()
        for spelling, canonical in mapping.items()
    ],
    CATEGORY_RULES.name: CATEGORIES,
}
