WITH kri_values AS {kri_long} FROM {grades_of_values}
