"""Models trained on traffic and manual reviews to complement the fixed detection rules."""
