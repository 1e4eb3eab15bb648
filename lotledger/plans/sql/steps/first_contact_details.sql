SELECT manager, mailing_address, phone FROM $manager_rollup
