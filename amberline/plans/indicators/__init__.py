"""Clean events, monthly totals and KRIs."""
