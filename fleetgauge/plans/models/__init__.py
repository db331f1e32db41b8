"""Models trained on fleet data: workload clustering, forecasting and owner prediction."""
