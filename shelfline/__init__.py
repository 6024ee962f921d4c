"""shelfline: supply-chain analytics on Spark.

Cleans and checks raw sales, stock, purchase-order, shipment and lot exports,
rolls stock forward per product and warehouse, plans replenishment, scores
deliveries, ages lots first-in-first-out and reports on revenue, stock and
suppliers.  Every operator is a DataFrame -> DataFrame transformation.
"""

__version__ = "0.1.0"
