"""Column expressions (``Column -> Column``) used by the operators."""

from cadastro.functions.casts import lenient_cast
from cadastro.functions.dates import age_in_years
from cadastro.functions.flags import encode_flag, is_recognised_flag
from cadastro.functions.text import is_json_blank, strip_spaces

__all__ = [
    "age_in_years",
    "encode_flag",
    "is_json_blank",
    "is_recognised_flag",
    "lenient_cast",
    "strip_spaces",
]
