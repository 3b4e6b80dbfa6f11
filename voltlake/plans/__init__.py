"""The jobs: functions of a session and a data folder that return a DataFrame.

They are grouped by subject. Where SQL can state what a job returns, that statement lies beside the
job's module in a file of the job's name.
"""
