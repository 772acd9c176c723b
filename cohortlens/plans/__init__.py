"""Report plans: each report as a lazy DataFrame over the table bundle, plus runnable jobs."""
