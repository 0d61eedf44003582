"""Statistical models of wear, risk, riding style and product names, fitted on the cluster."""
