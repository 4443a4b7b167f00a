"""Jobs that train models on the stored tables, using Spark MLlib or plain aggregations.

They take the same directories as the jobs in `wardline.plans`. Each publishes its scores, fitted
model and evaluation metrics as a single warehouse version, and returns the scores. Predictive
models use a time-based split: they train on earlier stays and are evaluated on later ones.
"""
