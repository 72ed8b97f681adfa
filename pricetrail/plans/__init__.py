"""Restartable pipelines that orchestrate the daily and refresh jobs."""
