"""DataFrame operators: mart, features, backtests, metrics, live scoring, monitors, profiles, panel."""
