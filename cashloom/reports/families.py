"""Group related documents by following references to any depth."""

from pyspark.sql import DataFrame

from cashloom.functions.aggregates import total
from cashloom.functions.expressions import derive_columns, named_columns
from cashloom.functions.numbers import exact_add
from cashloom.functions.text import has_code
from cashloom.ledger.keys import (
    IS_BALANCE_ROW,
    IS_INVOICE_LINE,
    IS_INVOICE_ROW,
    RECEIPT_KEY,
    with_line_keys,
)
from cashloom.operators.graphs import connected_components, find_roots
from cashloom.operators.joins import count_by, lookup_join, union_by_name
from cashloom.sources.scratch import materialize, save


def invoice_clusters(lines: DataFrame) -> DataFrame:
    """Cluster paid invoices connected by shared receipts, returning each invoice's cluster ID and cluster size.

    Each receipt is represented by its lowest invoice number (``anchor``). Only invoices with multiple anchors
    create edges, so the connected components algorithm runs on a graph far smaller than the input lines.
    """
    invoice_lines = lines.filter(f"{IS_INVOICE_LINE} AND pay_doc_no IS NOT NULL")
    receipt_invoices = with_line_keys(invoice_lines).select(*RECEIPT_KEY, "pay_doc_no")
    receipts = materialize(
        receipt_invoices.groupBy(*RECEIPT_KEY).agg(
            *named_columns(anchor="min(pay_doc_no)")
        )
    )
    invoice_anchors = materialize(
        lookup_join(receipt_invoices, receipts, RECEIPT_KEY, "inner").select(
            "pay_doc_no", "anchor"
        )
    )
    invoices = invoice_anchors.groupBy("pay_doc_no").agg(
        *named_columns(least="min(anchor)", greatest="max(anchor)")
    )

    edges = lookup_join(
        invoice_anchors, invoices.filter("least < greatest"), ["pay_doc_no"], "inner"
    )
    components = connected_components(
        edges.select(*named_columns(a="anchor", b="least"))
    )

    members = union_by_name(
        [
            invoices.select("pay_doc_no", *named_columns(node="least")),
            receipts.select(*named_columns(node="anchor")),
        ]
    )
    members = materialize(
        lookup_join(members, components, ["node"]).select(
            "pay_doc_no", *named_columns(cluster_id="coalesce(component, node)")
        )
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        *named_columns(
            invoice_count="count(pay_doc_no)",
            receipt_count="count_if(pay_doc_no IS NULL)",
        )
    )
    return lookup_join(
        members.filter("pay_doc_no IS NOT NULL"), cluster_sizes, ["cluster_id"], "inner"
    )


def _resolve_parents_and_roots(
    references: DataFrame, documents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Resolve (node, parent) references to each node's lowest-numbered parent and its root.

    Only parents present in ``documents`` are considered, and ``documents`` must be unique by ``doc_no``.
    """
    parents = documents.select(*named_columns(parent="doc_no"))
    valid_references = lookup_join(
        references.filter("node <> parent"), parents, ["parent"], "inner"
    )
    edges = save(
        valid_references.groupBy("node").agg(*named_columns(parent="min(parent)"))
    )
    return edges, find_roots(edges)


def reversal_roots(headers: DataFrame) -> DataFrame:
    """Return each receivables document with the root receipt of its reversal chain, or a null root for a cycle."""
    ar_headers = headers.filter(has_code("doc_type", "AR"))
    documents = ar_headers.select("doc_no").distinct()
    edges, roots = _resolve_parents_and_roots(
        ar_headers.select(*named_columns(node="doc_no", parent="crdt_doc_no")),
        documents,
    )

    chains = derive_columns(
        lookup_join(
            documents,
            edges.join(roots, "node", "left").withColumnRenamed("node", "doc_no"),
            ["doc_no"],
        ),
        root_doc_no="if(parent IS NULL, doc_no, root)",
        depth="if(parent IS NULL, 0, int(depth))",
    )
    descendant_counts = count_by(
        roots.select(*named_columns(root_doc_no="root")), ["root_doc_no"], "followers"
    )
    with_counts = lookup_join(
        chains, descendant_counts, ["root_doc_no"], counts=["followers"]
    )
    chain_size = named_columns(
        chain_size="if(root_doc_no IS NULL, NULL, followers + 1)"
    )
    return with_counts.select("doc_no", "root_doc_no", "depth", *chain_size)


def adjustment_rollup(balances: DataFrame) -> DataFrame:
    """Return each adjusted invoice with the count, maximum depth and total of its descendant memos."""
    balance_rows = balances.filter(IS_BALANCE_ROW)
    documents = materialize(
        balance_rows.groupBy("doc_no").agg(
            *named_columns(
                doc_total="coalesce(max(doc_total), 0)",
                is_invoice=f"max({IS_INVOICE_ROW})",
            )
        )
    )
    memos = documents.filter("NOT is_invoice").select(
        *named_columns(node="doc_no"), "doc_total"
    )
    references = lookup_join(
        balance_rows.select(*named_columns(node="doc_no", parent="parent_doc_no")),
        memos,
        ["node"],
        "left_semi",
    )
    _, roots = _resolve_parents_and_roots(references, documents)

    adjustments = (
        roots.join(memos, "node")
        .groupBy(*named_columns(doc_no="root"))
        .agg(
            *named_columns(
                adjustment_count="count(*)",
                max_depth="int(max(depth))",
                adjustment_total=total("doc_total"),
            )
        )
    )
    invoices = adjustments.join(documents.filter("is_invoice"), "doc_no")
    return invoices.select(
        *adjustments.columns,
        *named_columns(net_total=exact_add("doc_total", "adjustment_total")),
    )
