"""Whole jobs: functions of (spark, folder of tables) returning a DataFrame."""
