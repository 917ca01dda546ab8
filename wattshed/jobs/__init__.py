"""Restartable batch jobs that write data: landing, warehouse build, analysis and corrections."""
