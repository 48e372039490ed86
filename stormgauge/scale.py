"""The five-level flood-risk scale.

Limits are millimetres of rain, inclusive, for the trailing 1-hour, 4-hour and 24-hour totals.  Meeting
any one of the three limits of a level is enough, and the highest level met wins.  Level names are data
and stay in the original Portuguese.
"""

from __future__ import annotations

# Level names from least to most severe; the rank of a level is its position, 1 to 5.
LEVELS = ["MUITO_BAIXO", "BAIXO", "MODERADO", "ALTO", "MUITO_ALTO"]

# Rain limits in mm for (1h, 4h, 24h) totals, per level above the lowest.
LIMITS = {
    "BAIXO": (35, 50, 75),
    "MODERADO": (50, 65, 100),
    "ALTO": (70, 90, 150),
    "MUITO_ALTO": (100, 130, 220),
}

# Display colour per level, and the colour of an unknown level text.
COLOURS = {
    "MUITO_BAIXO": "#32CD32",
    "BAIXO": "#FFD700",
    "MODERADO": "#FFA500",
    "ALTO": "#FF4444",
    "MUITO_ALTO": "#8B0000",
}
UNKNOWN_COLOUR = "#808080"

# Display description per level, and the description of an unknown level text.
DESCRIPTIONS = {
    "MUITO_BAIXO": "Situação normal. Sem riscos identificados.",
    "BAIXO": "Atenção. Monitoramento recomendado.",
    "MODERADO": "Cuidado. Possível risco de alagamentos pontuais.",
    "ALTO": "Alerta. Risco de alagamentos e deslizamentos.",
    "MUITO_ALTO": "Perigo. Alto risco de eventos extremos!",
}
UNKNOWN_DESCRIPTION = "Nível desconhecido"

# Status texts: the lowest level is normal, anything else is an active alert.
STATUS_NORMAL = "Normal"
STATUS_ACTIVE = "Alerta ativo"

# Levels shown as severe.
SEVERE_LEVELS = ["ALTO", "MUITO_ALTO"]

# Alerting defaults for missing measures.
DEFAULT_HUMIDITY = 70
DEFAULT_TEMP = 23
# Humidity written by the alert-log maintenance fix.
REPAIR_HUMIDITY = 75

# Horizons of the trailing totals, in readings (or hours for the clock variant).
HORIZONS = (1, 4, 24)

# A repeated level is saved again only after this gap.
REPEAT_GAP_SECONDS = 3600


def rank_of(level: str) -> int | None:
    """1-based rank of a known level text, or None."""
    return LEVELS.index(level) + 1 if level in LEVELS else None
