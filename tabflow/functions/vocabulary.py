"""The customer schema: column order, kinds and the known levels of each text feature."""

from __future__ import annotations

# Text features of the customer schema, in table order.
TEXT_FEATURES = [
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
]

# Numeric inputs of the customer schema, in the order they lead a feature vector.
NUMERIC_FEATURES = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]

# The three continuous numerics that the recipes scale.
SCALED_NUMERICS = ["tenure", "MonthlyCharges", "TotalCharges"]

# Known levels of every text feature, sorted by code point.
LEVELS = {
    "gender": ["Female", "Male"],
    "Partner": ["No", "Yes"],
    "Dependents": ["No", "Yes"],
    "PhoneService": ["No", "Yes"],
    "MultipleLines": ["No", "No phone service", "Yes"],
    "InternetService": ["DSL", "Fiber optic", "No"],
    "OnlineSecurity": ["No", "No internet service", "Yes"],
    "OnlineBackup": ["No", "No internet service", "Yes"],
    "DeviceProtection": ["No", "No internet service", "Yes"],
    "TechSupport": ["No", "No internet service", "Yes"],
    "StreamingTV": ["No", "No internet service", "Yes"],
    "StreamingMovies": ["No", "No internet service", "Yes"],
    "Contract": ["Month-to-month", "One year", "Two year"],
    "PaperlessBilling": ["No", "Yes"],
    "PaymentMethod": [
        "Bank transfer (automatic)", "Credit card (automatic)", "Electronic check", "Mailed check",
    ],
}

# Every column of a customer extract, in table order.
CUSTOMER_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService",
    "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling",
    "PaymentMethod", "MonthlyCharges", "TotalCharges", "Churn", "extracted_at",
]

# Columns kept by the interaction-feature selection, in output order.
INTERACTION_KEEP = ["tenure", "OnlineSecurity", "TechSupport", "Contract", "MonthlyCharges", "TotalCharges"]


def indicator_names(drop_first: bool = False) -> list[str]:
    """Names ``{feature}_{level}`` of the one-hot indicators, features in table order."""
    names = []
    for feature in TEXT_FEATURES:
        levels = LEVELS[feature][1:] if drop_first else LEVELS[feature]
        names.extend(f"{feature}_{level}" for level in levels)
    return names


def feature_names(drop_first: bool = False) -> list[str]:
    """The numeric inputs followed by the indicators: 30 names with drop_first, else 45."""
    return NUMERIC_FEATURES + indicator_names(drop_first)
