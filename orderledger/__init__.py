"""orderledger: order, stock and payment reconciliation on Spark.

Reports payments against invoices, deliveries against customer invoices and
receipts against vendor bills, and imports web-shop supplier, item and order
feeds into the ledger with the documents that follow from them. Every
operator takes and returns Spark DataFrames.
"""
