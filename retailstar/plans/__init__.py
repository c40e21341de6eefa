"""Analytical reports and the batch load, reload and refresh jobs."""
