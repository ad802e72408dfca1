"""Domain constants and run defaults shared by the jobs."""

from __future__ import annotations

import datetime as _dt

# The three channel groups every dense grid and support table is built for.
CHANNEL_GROUPS: tuple[str, ...] = ("LOJA", "VENDA DIRETA", "E-COMMERCE")

# Peer levels used to fill a store's missing day, narrowest first:
# (level name, store-dimension column holding the area value).
FILL_LEVELS: tuple[tuple[str, str], ...] = (
    ("subdistrict", "subdistrict_code"),
    ("district", "district_code"),
    ("municipality", "municipality_code"),
    ("state", "state"),
)

# Word written for a missing product attribute.
DEFAULT_WORD = "NAO INFORMADO"

# Holiday names (upper case, accents kept) flagged as key selling dates.
KEY_FEASTS: tuple[str, ...] = ("PÁSCOA", "NATAL")

# Status text (trimmed, upper case) of an operating store point.
ACTIVE_STATUS = "ATIVA"

# Static store attributes used as model inputs.
STATIC_ATTRIBUTES: tuple[str, ...] = ("cluster", "state", "store_type", "store_model")

# Attributes of the material dimension, in output order.
MATERIAL_ATTRIBUTES: tuple[str, ...] = (
    "description", "licensor", "brand", "sub_brand", "family", "sub_family",
    "flavor", "sugar", "lactose", "alcohol", "theme", "category", "packaging",
)

HORIZON_DAYS = 35
CONTEXT_DAYS = 90
LAGS_VALIDATION = 5
LAGS_FINAL = 12
GATE_MAX_RMSE = 10000.0
TRAINING_START = _dt.date(2019, 1, 1)
COVARIATE_OFFSETS_DEPLOY: tuple[int, ...] = (0, 1, 2, 3)
COVARIATE_OFFSETS_VALIDATION: tuple[int, ...] = (0, -1, -2, -3)
