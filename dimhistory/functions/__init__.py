"""Column functions shared by the operators."""

from dimhistory.functions.tiers import assign_tier
from dimhistory.functions.text import clean_text, fold_text, nfc
from dimhistory.functions.compare import same_state, differs

__all__ = ["assign_tier", "clean_text", "fold_text", "nfc", "same_state", "differs"]
