"""Attributes of orders and product categories."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, lower

from rainledger.functions.labels import first_match

# Category groups in priority order, with the substrings to match in English category names.
CATEGORY_GROUP_KEYWORDS = {
    "Eletrônicos": ("electronics", "computer", "tablet", "telephony"),
    "Casa e Decoração": ("furniture", "home", "bed", "bath", "kitchen"),
    "Moda e Esporte": ("fashion", "shoes", "watches", "sport"),
    "Saúde e Beleza": ("health", "beauty", "perfumery", "baby"),
    "Alimentos": ("food", "drinks", "market"),
    "Auto e Ferramentas": ("auto", "construction", "tools"),
    "Livros e Cultura": ("books", "music", "dvds", "art"),
}
OTHER_GROUP = "Outros"


def category_group(category: Column) -> Column:
    """Return the first matching group. Keywords match as substrings, so 'party' matches 'art'."""
    name = lower(category)
    conditions = {
        group: name.rlike("|".join(keywords))
        for group, keywords in CATEGORY_GROUP_KEYWORDS.items()
    }
    return first_match(conditions, OTHER_GROUP)


def item_ticket(revenue: Column, items_count: Column) -> Column:
    """Compute revenue per item. An order with no numbered line items counts as one item."""
    return revenue.cast("double") / greatest(items_count, lit(1))


def is_late(delay_days: Column) -> Column:
    """Return whether delivery was at least one full day after the estimate; false for null."""
    return (delay_days > 0).eqNullSafe(True)
