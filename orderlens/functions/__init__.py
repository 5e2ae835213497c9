"""Column expressions shared by every job."""

from orderlens.functions.measures import (discount_amount, exact_money,
                                          gross_amount, money, net_amount,
                                          percent_change, ratio,
                                          tile_of_position)
from orderlens.functions.parsing import (moment, month_text, parse_customer_id,
                                         parse_iso_date, parse_order_date,
                                         strip_outer_space, with_order_date)
from orderlens.functions.text import (is_valid_email, normalize_product_name,
                                      normalize_status,
                                      title_case_letter_runs)

__all__ = [
    "discount_amount", "exact_money", "gross_amount", "money", "net_amount",
    "percent_change", "ratio", "tile_of_position", "moment", "month_text",
    "parse_customer_id", "parse_iso_date", "parse_order_date",
    "strip_outer_space", "with_order_date", "is_valid_email", "normalize_product_name",
    "normalize_status", "title_case_letter_runs",
]
