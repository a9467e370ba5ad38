"""Business literals of the CRM funnel.

These are the defaults of every operator parameter that names a status, a
funnel, a stage or a display header. They are data about the CRM account
being analysed, so callers may pass other values.
"""

from __future__ import annotations

# Deal statuses as the CRM writes them: open, won, lost.
STATUS_OPEN = "Em andamento"
STATUS_WON = "Ganho"
STATUS_LOST = "Perdido"
KNOWN_STATUSES = (STATUS_OPEN, STATUS_WON, STATUS_LOST)

# Name of the "all funnels" choice offered before the real funnels.
ALL_FUNNELS = "Geral"

# The funnel whose stages carry no number and which gets its own treatment.
SPECIAL_FUNNEL = "AMBULANTE ESSENCIAL"

# Unnumbered stage labels of the special funnel.
UNNUMBERED_STAGES = ("CONTATO", "TYPEFORM", "CONTRATO")

# Text that marks a deal as belonging to the segment when found in its description.
SEGMENT_MARKER = "CA"

# Stage label that receives new leads.
LEADS_STAGE = "1.1 LEADS"

# Label prefixes of the archive-like funnels that the dashboard hides.
HIDDEN_STAGE_PREFIXES = ("5", "6")

# Funnel categories of the win-time report: (substring of the raw funnel name, category),
# first match wins, then the default.
FUNNEL_CATEGORY_RULES = (("SERVICE", "Service"), ("POS", "POS"))
FUNNEL_CATEGORY_DEFAULT = "Ambulante Essencial"

# Ordinal given to every stage of the special funnel by the batch stage ordering.
SPECIAL_FUNNEL_ORDINAL = 2.0

# Display headers of the saved status and stage report, in file order.
STATUS_STAGE_REPORT_HEADERS = ("Status do Estágio", "Nome do Estágio", "Quantidade Total")

# Column order of the flat deal export.
FLAT_COLUMNS = (
    "stage_detail",
    "stage_name",
    "stage_number",
    "stage_status",
    "person",
    "title",
    "date_created",
    "date_lost",
    "date_won",
    "organization",
    "description",
)

# Column order of the normalised deal export, after its unnamed leading index.
NORMALISED_COLUMNS = (
    "stage_detail",
    "stage_name",
    "stage_number",
    "stage_status",
    "title",
    "date_created",
    "date_lost",
    "date_won",
    "description",
    "loss_reason",
    "id",
    "type",
)
