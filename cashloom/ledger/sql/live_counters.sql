SELECT role, companyno, division_key, counter_value, source_row_count, conflicting FROM counters
