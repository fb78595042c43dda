SELECT input_row, grp AS input_hdr_group_id, a.doc_no AS pay_doc_no,
       i.c_doc_total AS c_amount, c_paid_amount AS c_netamount, i.c_doc_total - c_paid_amount AS c_discount,
       amount, netamount, round(amount - netamount, 12) AS discount, round(netamount * account_factor, 12) AS account_amount
FROM accepted
