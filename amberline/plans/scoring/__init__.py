"""Traffic lights and risk scores, computed from the fact tables or from submitted KRI values."""
