-- uses: filter_factors_table
UNPIVOT filter_factors_table ON log_cap, earnings_yield, book_to_price, ret_1m
INTO NAME factor VALUE amount
