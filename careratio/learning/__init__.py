"""Statistical models of facility ratios, fitted on the cluster."""
