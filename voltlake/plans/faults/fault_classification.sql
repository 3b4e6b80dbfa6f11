SELECT sample_id, device_id, fault_num, fault_indicator FROM complete_samples
